"""Write a DataFrame as a single text file, such as a manifest or a dataset card."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mensario.storage.files import list_children, read_blocks, write_blocks
from mensario.storage.scratch import temporary_folder


def write_document(
    items: DataFrame,
    location: str,
    *,
    head: str,
    separator: str,
    tail: str,
    without_items: str | None = None,
) -> None:
    """Write ``head``, the sorted single-column ``items`` delimited by ``separator``, and ``tail``.

    Spark sorts, renders and writes the text in parallel. Only the concatenation of the part files
    is sequential: it runs as a streaming copy in one task, and the output is written atomically.
    """
    with temporary_folder(items.sparkSession, "document") as folder:
        items.write.text(folder, compression="none", lineSep=separator)
        part_sizes = {
            name: size
            for name, size in list_children(folder)
            if name.startswith("part-") and size
        }

        def iter_blocks() -> Iterator[bytes]:
            yield head.encode()
            remaining_bytes = sum(part_sizes.values()) - len(separator.encode())
            for name in sorted(part_sizes, key=lambda name: int(name.split("-")[1])):
                for block in read_blocks(f"{folder}/{name}"):
                    yield block[: max(remaining_bytes, 0)]
                    remaining_bytes -= len(block)
            yield tail.encode()

        @arrow_udf("bigint")
        def concat_parts(_: pa.Array) -> pa.Array:
            content = (
                [without_items.encode()]
                if without_items and not part_sizes
                else iter_blocks()
            )
            return pa.array([write_blocks(location, content)])

        items.sparkSession.range(1, numPartitions=1).select(
            concat_parts("id")
        ).collect()
