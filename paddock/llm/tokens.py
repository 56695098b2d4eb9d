"""Token counts under a unigram vocabulary, computed on shared prefixes.

The best way to split a word into pieces is found from its front: the best score
up to a character depends on the characters before it only.  Words with a common
prefix therefore share all scores of that prefix.  The distinct words of a batch
of texts form a trie, which their sorted order walks depth first; each of its
nodes is scored once, and each word's number of pieces is kept at its end.
"""

from __future__ import annotations

import math
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import slices

#: Bytes of text whose distinct words form one trie.
TRIE_TEXT = 16 << 20
#: Marks the front of a word in the vocabulary.
WORD_START = "▁"


def ranked_vocabulary(model_file: str | None = None) -> dict[str, float]:
    """Pieces and log likelihoods of a SentencePiece model whose pieces are ranked
    by frequency, by default that of the folder in ``TOKENIZER_DIR``.  The piece
    of rank r is taken to be proportional to 1 / r."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class UnigramCounter:
    """Counts the pieces of words in their best split."""

    def __init__(self, scores: dict[str, float]):
        #: a piece's score, or None for what only ends a piece
        self.endings: dict[str, float | None] = {
            piece[i:]: None for piece in scores for i in range(1, len(piece))}
        self.endings.update(scores)
        #: a character outside the vocabulary becomes its UTF-8 bytes
        self.unknown = min(scores.values(), default=0.0) - 10

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each word; ``words`` are distinct and sorted."""
        endings, unknown = self.endings, self.unknown
        best, pieces, out = [0.0], [0], []
        for previous, word in pairwise(["", *(WORD_START + w for w in words)]):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                score, number = best[end - 1] + size * unknown, pieces[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = endings.get(word[start:end], unknown)
                    if piece is unknown:
                        break
                    if piece is not None and best[start] + piece > score:
                        score, number = best[start] + piece, pieces[start] + 1
                best.append(score)
                pieces.append(number)
            out.append(pieces[-1])
        return out


def count_tokens(docs: DataFrame, scores: dict[str, float], text_col: str = "text",
                 out_col: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text.

    A text is split at white space, and each word, with a mark at its front, into
    the pieces of greatest total log likelihood.  Characters without a piece count
    as their UTF-8 bytes.  Null and empty texts have no tokens.  A column named
    ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    counter: list[UnigramCounter] = []

    def count_slice(texts: pa.Array) -> np.ndarray:
        split = pc.utf8_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        order = sorted((i for i, w in enumerate(distinct) if w), key=distinct.__getitem__)
        numbers = np.zeros(len(distinct) + 1, dtype=np.int64)
        numbers[order] = counter[0].count([distinct[i] for i in order])
        sums = np.concatenate([[0], np.cumsum(numbers[words.indices.to_numpy()])])
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        return sums[ends] - sums[ends - lengths]

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not counter:
            counter.append(UnigramCounter(shared.value))
        parts = [count_slice(texts.slice(start, rows)) for start, rows in slices(texts, TRIE_TEXT)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]))

    return docs.withColumn(out_col, count(F.col(text_col)))
