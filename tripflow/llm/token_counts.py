"""Token counts of whole texts under a SentencePiece BPE vocabulary, without making the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tripflow.llm.memory import Memory

#: Stretches of text that a Python worker remembers the counts of, and the longest of them.
REMEMBERED, LONGEST = 150_000, 32

#: The character that vocabularies of this kind write for a blank.
BLANK = "▁"


class TokenCounter:
    """Counts tokens by merging neighbours.

    The vocabulary holds scored pieces.  Of all neighbours that join to a piece, the best scored merge first, from the
    left where scores are equal.  Characters outside the vocabulary stay apart, one token for each of their bytes.
    """

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not any(f(i) for f in special)}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        # No merge crosses a blank after another character, nor touches a line end or tab that no piece has.
        if any(BLANK in piece.lstrip(BLANK) for piece in scores):
            raise ValueError(f"{path} has pieces that span words")
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in scores))
        self.stretches = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|[{alone}]" if alone else ""))
        #: Finds a character that is no piece, and so becomes its bytes.
        self.strange = re.compile("[^" + re.escape("".join(p for p in scores if len(p) == 1)) + "]").search
        self.neighbours = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.counts = Memory(self.counted, REMEMBERED, LONGEST)

    def counted(self, stretch: str) -> int:
        """Tokens of one stretch, cut where two characters meet that no piece has side by side."""
        cuts = [i for i in range(1, len(stretch)) if stretch[i - 1 : i + 1] not in self.neighbours]
        if not cuts:
            return self.merged(stretch)
        return sum(self.counts[stretch[a:b]] for a, b in zip([0, *cuts], [*cuts, len(stretch)]))

    def merged(self, stretch: str) -> int:
        """Tokens of one stretch: its characters less the merges made.

        A symbol is the text from its place to the next symbol's, so the linked places are all there is to keep.
        """
        rank_of, size = self.ranks.get, len(stretch)
        count, after, before = size, list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry holds the rank above the place of the left symbol, so equal ranks merge from the left.
        queue = [rank << 32 | i for i in range(size - 1) if (rank := rank_of(stretch[i : i + 2]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            if (j := after[i]) >= size or rank_of(stretch[i : (k := after[j])]) != entry >> 32:
                continue  # one of the two has been merged since
            after[i], after[j] = k, size
            count -= 1
            if k < size:
                before[k] = i
                if rank := rank_of(stretch[i : after[k]]):
                    heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of(stretch[h:k])):
                heappush(queue, rank << 32 | h)
        return count + sum(len(c.encode()) - 1 for c in stretch if c not in self.ranks) if self.strange(stretch) else count

    def count(self, text: str) -> int:
        """Tokens of a text, as the library encodes it without begin and end."""
        return sum(map(self.counts.__getitem__, self.stretches.findall(self.model.normalize(text)))) if text else 0


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _counted(batches: Iterator[pa.RecordBatch], name: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(SparkFiles.get(name))
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        counts = pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pc.binary_length(texts).cast(pa.int64()), counts, pc.greater(counts, limit)],
            ["id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Count the tokens of every whole text, and tell which texts have more than ``limit``.

    ``vocabulary`` is a SentencePiece BPE model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``; Spark
    ships it to the executors.  Returns one row per input row: the key, ``n_bytes`` (in UTF-8), ``n_tokens`` and
    ``over_limit``.  A null text counts as empty and has none.  Names of special tokens in a text are ordinary text.
    Repeated rows and null keys each keep their row; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)
    out = T.StructType([T.StructField("id", documents.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
                        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    source = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(lambda batches: _counted(batches, name, limit), out).withColumnRenamed("id", key)
