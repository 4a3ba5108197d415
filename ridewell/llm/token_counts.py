"""Token counts of whole texts under a SentencePiece model.

No piece of such a model holds a space after another character, so text before and
after a gap never merges and each word can be counted alone.  Words that are proven to
encode as one token are looked up; only the others go through the model's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.llm.wordwise import slices

GAP = "▁"
PRETOKEN = re.compile(f"{GAP}+[^{GAP}]*")
KNOWN_WORDS = 400_000


def pretokens(normalized: str) -> list[str]:
    """Split normalized text before each run of gaps."""
    if GAP * 2 in normalized or normalized.endswith(GAP):
        return PRETOKEN.findall(normalized)
    return [GAP + word for word in normalized.split(GAP)[1:]]


def whole_tokens(model: bytes) -> dict[str, int]:
    """The pieces that the model encodes as one token when they stand alone, each with its count of 1.

    Raises ValueError for a model whose pieces reach across gaps or whose text does not begin with a gap.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(GAP in piece.lstrip(GAP) for piece in pieces) or processor.normalize("a") != GAP + "a":
        raise ValueError("words of this model cannot be counted one by one")
    leading = [piece for piece in pieces if piece.startswith(GAP) and piece != GAP]
    alone = processor.encode([piece[1:] for piece in leading])
    # A single gap is one known character, so nothing is left to merge in it.
    return {piece: 1 for piece, ids in zip(leading, alone, strict=True) if len(ids) == 1} | {GAP: 1}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count each text's tokens as the SentencePiece model at ``model_path`` gives them, without begin or end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  A null
    or empty text has no bytes and no tokens.  The model file is read where this is called
    and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    whole = whole_tokens(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = dict(whole)
        for batch in slices(batches):
            rows = [pretokens(text) for text in processor.normalize([text or "" for text in batch["text"].to_pylist()])]
            if len(known) > KNOWN_WORDS:
                known = dict(whole)
            rest = list({word for row in rows for word in row}.difference(known))
            known.update(zip(rest, map(len, processor.encode([word[1:] for word in rest], num_threads=1)), strict=True))
            counts = [sum(map(known.__getitem__, row)) for row in rows]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
