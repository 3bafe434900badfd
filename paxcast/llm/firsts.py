"""Rows that share a key, each with the smallest document that holds the key.

Spark sorts the rows by key and document, so a key of any size is dealt over as many tasks as it
fills. Each task remembers the first document of the key it is in; the last key of every task is
looked up by the tasks after it. The result does not depend on where the tasks are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.llm.tables import saved


def with_first_document(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The rows with other_id and other_mark: the smallest (doc_id, mark) among rows of the same key.

    Rows of that smallest doc_id itself are left out. ``key``, doc_id and mark are integers, never
    null. The result is kept in the work folder under ``name``.
    """
    order, columns = [key, "doc_id", "mark"], rows.columns

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, last = None, None  # the task's first key; key, document and mark that began the current run
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, doc, mark = (batch[c].to_numpy() for c in order)
            opening, last = (keys[0], last) if last is None else (opening, last)
            last = last or (keys[0], doc[0], mark[0])
            starts = np.flatnonzero(np.concatenate([[keys[0] != last[0]], keys[1:] != keys[:-1]]))
            run = np.searchsorted(starts, np.arange(len(keys)), side="right")
            first_doc, first_mark = np.append(last[1], doc[starts]), np.append(last[2], mark[starts])
            last = (keys[-1], first_doc[-1], first_mark[-1])
            keep = np.flatnonzero((doc != first_doc[run]) | (keys == opening))
            kept = batch.take(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first_doc[run][keep], pa.int64()), pa.array(first_mark[run][keep], pa.int32()), pa.array(np.zeros(len(keep), bool))],
                [*columns, "other_id", "other_mark", "closing"])
        if last is not None:
            known = {key: last[0], "other_id": last[1], "other_mark": last[2], "closing": True}
            yield pa.RecordBatch.from_arrays([pa.array([known.get(f.name)], f.type) for f in kept.schema]
                                             + [pa.array([known[c]], t) for c, t in (("other_id", pa.int64()), ("other_mark", pa.int32()), ("closing", pa.bool_()))],
                                             [*columns, "other_id", "other_mark", "closing"])

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema] + ["other_id long", "other_mark int", "closing boolean"])
    paired = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pair, schema), name)
    # One row a task: the key that may go on in the next one.
    earlier = paired.where("closing").groupBy(key).agg(F.min(F.struct("other_id", "other_mark")).alias("earlier"))
    first = F.least(F.struct("other_id", "other_mark"), F.col("earlier"))
    return (paired.where("not closing").join(F.broadcast(earlier), key, "left").withColumn("first", first)
            .where("doc_id != first.other_id").select(*columns, "first.other_id", "first.other_mark"))
