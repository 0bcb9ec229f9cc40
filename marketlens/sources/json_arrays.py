"""Files that each hold one JSON array of objects, as crawls and extraction runs store them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.answer_json import PARSED_ARROW, PARSED_TYPE, SLICE, ArrayReader, compact, describe_answer
from marketlens.session import stored

_PARSED = pa.schema([("file", pa.string()), ("element", pa.string()), *PARSED_ARROW])


def read_json_arrays(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(objects, quarantine)`` of all array files under ``path``.

    ``objects`` has ``file``, the object as JSON text (``answer``) and its ``entries``; numbers keep
    their text and ``NaN`` is allowed. ``quarantine`` has ``file``, ``element`` and ``reason``: a file
    that is no complete array (``not_an_array``, without ``element``) gives no objects, and an element
    that is no object with a key (``not_object``, ``empty_object``) is set aside alone. A missing path
    raises; files without any byte are passed over, as in all of Spark's readers.

    Large files are read by several tasks, cut at closing braces. The pieces of a file then pass
    through one task in their order, which holds no more than a few elements at a time.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(elements: list) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(elements), SLICE):
                found = [{"file": file, "element": None, **describe_answer(e)} for e in elements[at:at + SLICE]]
                for row, element in zip(found, elements[at:at + SLICE]):
                    row["element"] = compact(element) if row["reason"] else None
                yield pa.RecordBatch.from_pylist(found, _PARSED)

        def close() -> Iterator[pa.RecordBatch]:
            # The brace after the last piece is in the file only if the sizes say so.
            yield from rows(reader.finish(waiting + "}" * (seen == size)))
            if not reader.ok:
                yield pa.RecordBatch.from_pylist([{"file": file, "reason": "not_an_array"}], _PARSED)

        file = None
        for part in (batch[at:at + SLICE] for batch in batches for at in range(0, batch.num_rows, SLICE)):
            for name, size_now, length, value in zip(*(column.to_pylist() for column in part.columns)):
                if name != file:
                    if file is not None:
                        yield from close()
                    file, size, reader, waiting, seen = name, size_now, ArrayReader(), "", 0
                elif elements := reader.feed(waiting + "}"):
                    yield from rows(elements)
                waiting, seen = value, seen + length + 1
        if file is not None:
            yield from close()

    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").alias("length"), "value")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = pieces.repartition(tasks, "file").sortWithinPartitions("file", "block", "at").select("file", "size", "length", "value")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PARSED_TYPE.fields)
    parsed = stored(in_order.mapInArrow(parse, f"file string, element string, {fields}"), "json_arrays")
    # What was read of a file before its damage doesn't count.
    broken = parsed.where("reason = 'not_an_array'").select("file", "element", "reason")
    whole = parsed.join(broken.select("file"), "file", "left_anti")
    return (whole.where("reason IS NULL").select("file", "answer", "entries"),
            whole.where("reason IS NOT NULL").select("file", "element", "reason").unionByName(broken))
