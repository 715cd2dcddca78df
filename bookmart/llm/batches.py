"""Columns computed per text block and added to the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.llm.textblocks import SMALL_BLOCK, Block, blocks


def add_text_columns(docs: DataFrame, text: str, keep: list[str], schema: str,
                     compute: Callable[[], Callable[[Block], dict[str, np.ndarray]]]) -> DataFrame:
    """The columns ``keep`` of docs, then those of ``schema`` ("name type, ...") computed from the text.

    ``compute`` runs once per task and returns the function that measures a block. New columns replace kept
    ones of the same name. Rows keep their order and nothing shuffles.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    keep = [c for c in keep if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = compute()
        for batch in batches:
            for block in blocks(batch.column(len(keep)), SMALL_BLOCK):
                found = measure(block)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(block.first, block.n) for c in batch.columns[:-1]] + [pa.array(found[c]) for c in names],
                    names=keep + names)

    rows = docs.select(*[docs[c] for c in keep], docs[text].alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*fields, schema]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text") -> DataFrame:
    """(doc_id, label int, text) of at most ``rows`` labelled documents, chosen by a hash of the id.

    Rows without an id or a label are left out; of several labels of one id the largest counts. The chosen
    ids are few by that bound, so they are broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", docs[text].alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("_label").alias("label"), "text")
