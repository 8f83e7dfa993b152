"""Token counts of documents under a unigram vocabulary, without tokenising any text twice.

The best segmentation of a pre-token extends that of its prefixes. Distinct pre-tokens are inserted into a
trie whose nodes hold the forward score and token count of their prefix, so what pre-tokens have in
common is computed once; the count at a pre-token's last node serves all its occurrences.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.worker import kept_in_worker

MARK = "▁"  # stands for the white space before a word in the vocabulary
_NODES = 1_500_000  # the trie starts anew beyond this size


def piece_scores(pieces: list[str]) -> dict[str, float]:
    """Log probabilities of pieces listed by falling frequency: the k-th is taken to occur 1/k as often."""
    total = sum(1 / k for k in range(1, len(pieces) + 1))
    return {piece: -math.log(k * total) for k, piece in enumerate(pieces, start=1)}


class TokenTrie(dict):
    """Pre-token -> number of tokens of its most probable segmentation.

    A character that no piece covers becomes its UTF-8 bytes, each scored below any piece.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.start()

    def start(self) -> None:
        self.clear()
        self.root: tuple[dict, float, int] = ({}, 0.0, 0)
        self.nodes = 0

    def __missing__(self, word: str) -> int:
        if self.nodes > _NODES:
            self.start()
        node, path = self.root, [self.root]
        for end, letter in enumerate(word, start=1):
            after = node[0].get(letter)
            if after is None:
                size = len(letter.encode())
                best, count = path[-1][1] + size * self.byte_score, path[-1][2] + size
                for begin in range(max(0, end - self.longest), end):
                    score = self.scores.get(word[begin:end])
                    if score is not None and path[begin][1] + score > best:
                        best, count = path[begin][1] + score, path[begin][2] + 1
                after = node[0][letter] = ({}, best, count)
                self.nodes += 1
            node = after
            path.append(node)
        self[word] = node[2]
        return node[2]


def read_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model, most frequent first; control and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    own = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [model.id_to_piece(i) for i in own]


def token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs``; null and empty texts have 0 of both.

    ``vocabulary`` is the path of a SentencePiece model. Words are what white space separates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = kept_in_worker(("token counts", vocabulary), lambda: TokenTrie(piece_scores(read_pieces(vocabulary))))
        for batch in batches:
            words = (((text.as_py() or "").split()) for text in batch.column(1))
            found = [(len(w), sum(counts[MARK + x] for x in w)) for w in words]
            n_words, n_tokens = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Words and tokens of every one of the ``documents``, for budgets and mixing weights."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
