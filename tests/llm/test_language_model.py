"""The subword model against adding up all segmentations, on made-up words."""

import math
import os

import numpy as np
import pytest

from forgemetrics.llm import language_model
from forgemetrics.llm.lattice import Lattice


def summed(word: bytes, logs: dict[bytes, float]) -> float:
    """Probability of a word over all its segmentations, one by one."""
    if not word:
        return 1.0
    return sum(math.exp(logs[word[:n]]) * summed(word[n:], logs) for n in range(1, len(word) + 1) if word[:n] in logs)


def test_score_is_the_sum_over_all_segmentations(spark):
    """All documents are held out, so the pieces keep their first probabilities and no text length is learned."""
    ids = [i for i in range(60) if language_model.held_out(i, 7, 2)]
    texts = ["", "the", "The cat", "thereby\tin zq", None, "hello hello"]
    pieces, values, own = language_model.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    logs = dict(zip(pieces, values))
    assert not own and np.exp(values).sum() == pytest.approx(1)
    got = {r.doc_id: r for r in language_model.score(
        spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    for doc_id, text in zip(ids, texts):
        words = (text or "").lower().split()
        # With nothing seen, a text ends or goes on with equal odds after each word.
        expected = sum(math.log10(summed(b" " + w.encode(), logs)) for w in words) + (len(words) + 1) * math.log10(0.5)
        assert got[doc_id].score == pytest.approx(expected)


class UnigramFile:
    """Stands in for a file of log probabilities, made up for the test."""

    table = [("<unk>", 0.0), ("▁a", -1.5), ("b", -2.25), ("▁ab", -3.125), ("<0x00>", 0.0)]

    def __init__(self, model_file):
        pass

    get_piece_size = lambda self: len(self.table)
    get_score = lambda self, i: self.table[i][1]
    id_to_piece = lambda self, i: self.table[i][0]
    is_unknown = lambda self, i: i == 0
    is_control = lambda self, i: False
    is_byte = lambda self, i: i == 4


def test_scores_of_a_unigram_file_stay_as_they_are(monkeypatch):
    monkeypatch.setattr("sentencepiece.SentencePieceProcessor", UnigramFile)
    pieces, logs, own = language_model.load_pieces("any")
    known = dict(zip(pieces, logs))
    assert own and (known[b" a"], known[b"b"], known[b" ab"], known[b"z"]) == (-1.5, -2.25, -3.125, -3.125)
    assert Lattice(pieces, logs).log_probabilities([b" ab"])[0] == pytest.approx(math.log(summed(b" ab", known)))


def test_long_words_give_the_same_counts_without_keeping_their_pieces(monkeypatch):
    lattice = Lattice([bytes([c]) for c in range(256)] + [b"ab", b"aba", b"bb"], np.log(np.full(259, 1 / 259)))
    words = [b"abbab" * 30, b"abba" * 9]
    kept = lattice.expected_counts(words, np.array([2, 1]))
    monkeypatch.setattr("forgemetrics.llm.lattice._KEPT", 0)
    assert np.allclose(kept, lattice.expected_counts(words, np.array([2, 1])))
