"""Token counts of documents under a unigram vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for the white space before a word


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with a log-probability each.

    A unigram model states its own. A BPE model only ranks its pieces by frequency; by Zipf's law
    the piece of rank r then has a probability in proportion to 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in pieces}
    if all(s == int(s) for s in scores.values()):  # ranks, not probabilities
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {p: -math.log(1 - s) - total for p, s in scores.items()}
    return scores


class TrieCounts:
    """Number of tokens of each word in its most probable segmentation.

    New words are taken in sorted order, which walks the trie of them depth first: ``path`` holds
    the forward scores of the current prefix, so a prefix shared by many words is scored once.
    ``counts`` keeps what the walk found where a word ends. A character outside the vocabulary
    costs one token per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float], limit: int = 300_000):
        self.scores, self.limit = scores, limit
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        if len(self.counts) > self.limit:
            self.counts.clear()
        path, before = [(0.0, 0)], ""
        for word in sorted(words.difference(self.counts)):
            text = MARK + word
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                path.append(self._forward(text, end, path))
            self.counts[word], before = path[-1][1], text

    def _forward(self, text: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        size = len(text[end - 1].encode())
        best = path[end - 1][0] + size * self.unknown
        tokens = path[end - 1][1] + size
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(text[start:end])
            if score is not None and (score := score + path[start][0]) > best:
                best, tokens = score, path[start][1] + 1
        return best, tokens

    def __call__(self, texts: pd.Series) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        out = []
        for text in texts:
            words = (text or "").split()
            self.insert(set(words))
            out.append((len(words), sum(map(self.counts.__getitem__, words))))
        return out


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document, for budgets and mixture weights.

    Words are what white space separates; each is segmented with the mark of the space before it.
    A null, empty or blank text has no words and no tokens. Repeated rows are counted each; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = TrieCounts(shared.value)
        for texts in batches:
            yield pd.DataFrame(trie(texts), columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count("text").alias("counted")).select("doc_id", "counted.*")
