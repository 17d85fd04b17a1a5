"""Checksum formatted conversations to verify that no text was lost or trained on by mistake."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ipcensus.llm.batches import Batches, small_batches
from ipcensus.llm.chat import ChatTemplate, with_trained_texts
from ipcensus.llm.offset_codecs import Vocabulary

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DIGEST_KINDS = ("turns", "loss")
_ROWS_PER_BATCH = 4096


def audit_conversations(
    formatted: DataFrame, tokenizer: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per conversation, using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the decoded tokens selected by the loss mask. Unsplit
    conversations are hashed before the shuffle. SHA-256 digests cannot be merged, so the texts of
    a split conversation are shuffled to one partition and hashed incrementally in part order.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    is_whole = F.col("is_whole")
    parts = (
        with_trained_texts(formatted, tokenizer, template)
        .withColumn("turns", template.turns(F.col("formatted")))
        .select(
            "conv_id",
            "part",
            is_whole,
            F.concat_ws("", F.transform("turns", serialize_turn)).alias("turns"),
            F.concat_ws("", "trained_texts").alias("loss"),
            F.size("turns").alias("n_turns"),
            F.length("formatted").alias("formatted_chars"),
            F.size("input_ids").alias("n_tokens"),
        )
        .withColumn("loss_chars", F.length("loss"))
        .withColumns(
            {
                f"{name}_sha256": F.when(is_whole, F.sha2(name, 256))
                for name in _DIGEST_KINDS
            }
        )
        .withColumns({name: F.when(~is_whole, F.col(name)) for name in _DIGEST_KINDS})
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_batches(batches: Batches) -> Batches:
    parts = (part for batch in small_batches(batches) for part in batch.to_pylist())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    hashers = {name: hashlib.sha256() for name in _DIGEST_KINDS}
    for part in parts:
        if part["is_whole"]:
            return part
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    digests = {f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **totals, **digests}
