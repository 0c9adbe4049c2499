"""Read and write NDJSON files of upsert and delete actions in the search service's bulk API format.

An upsert takes two lines and a delete takes one::

    {"update":{"_index":"movies","_id":"42"}}
    {"doc":{"id":"42","title":"..."},"doc_as_upsert":true}
    {"delete":{"_index":"movies","_id":"43"}}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get_json_object,
    lit,
    monotonically_increasing_id,
    rtrim,
    sha2,
    size,
    split,
    struct,
    to_json,
    when,
)

from reelindex.operators.actions import with_parsed_json
from reelindex.operators.frames import estimate_size_bytes
from reelindex.operators.ordering import with_position
from reelindex.schemas import INT, TEXT, record
from reelindex.storage import folders
from reelindex.storage.scratch import scratch_space

# An action read from a bulk file. The file path and position in the file serve as its action id.
FILE_ACTION_SCHEMA = record(
    action_id=record(chunk_file=TEXT, pair=INT),
    doc_id=TEXT,
    doc=TEXT,
    action_line=TEXT,
    body_line=TEXT,
)

# Files up to this size are read as a single row. Larger files are read line by line across multiple tasks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

_DELETE_ACTION_PATTERN = r'^\s*\{\s*"delete"\s*:'


def action_line(collection: str, doc_id: Column, action: str = "update") -> Column:
    """Build the JSON action line that identifies the target document."""
    metadata = struct(
        lit(collection).alias("_index"), doc_id.cast("string").alias("_id")
    )
    return to_json(struct(metadata.alias(action)))


def to_line_pairs(documents_df: DataFrame, collection: str) -> DataFrame:
    """Serialize each document as an ``action_line`` and a ``body_line``.

    Null fields are written explicitly so that they overwrite existing values.
    """
    body = struct(
        struct(*documents_df.columns).alias("doc"), lit(True).alias("doc_as_upsert")
    )
    return documents_df.select(
        action_line(collection, col("id")).alias("action_line"),
        to_json(body, {"ignoreNullFields": "false"}).alias("body_line"),
    )


def to_delete_actions(ids_df: DataFrame, collection: str) -> DataFrame:
    """Build a delete ``action_line`` with a null ``body_line`` for each ``id``."""
    delete_line = action_line(collection, col("id"), "delete")
    return ids_df.select(
        delete_line.alias("action_line"), lit(None).cast("string").alias("body_line")
    )


def write_actions(actions_df: DataFrame, output_dir: str, chunk_size: int) -> None:
    """Append ``action_line`` and ``body_line`` rows to a directory, with at most ``chunk_size`` actions per file."""
    if chunk_size < 1:
        raise ValueError("a file holds at least one action")
    lines_df = actions_df.select(concat_ws("\n", "action_line", "body_line"))
    lines_df.write.mode("append").option("maxRecordsPerFile", chunk_size).text(
        output_dir
    )


def export_documents(
    documents_df: DataFrame, collection: str, output_dir: str, chunk_size: int = 500
) -> None:
    """Write each document to ``output_dir`` exactly once, with at most ``chunk_size`` documents per file.

    The export is append-only and idempotent: a rerun writes only the missing documents. If a
    previously exported document has since been changed or deleted, ``FileExistsError`` is raised
    and the export needs a new directory.
    """
    spark = documents_df.sparkSession
    pairs_df = to_line_pairs(documents_df, collection)
    if not folders.children(spark, output_dir):
        write_actions(pairs_df, output_dir, chunk_size)
        return
    digest = sha2("body_line", 256)
    exported_df = read_line_pairs(spark, output_dir).select(
        "action_line", coalesce(digest, lit("")).alias("exported")
    )
    with scratch_space(spark) as materialize:
        diff_df = materialize(
            pairs_df.join(exported_df, "action_line", "full").filter(
                ~digest.eqNullSafe(col("exported"))
            )
        )
        if not diff_df.filter("exported IS NOT NULL").isEmpty():
            raise FileExistsError(f"{output_dir} holds an export of other documents")
        write_actions(diff_df, output_dir, chunk_size)


def read_line_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each action's ``id``, ``action_line``, ``body_line``, ``chunk_file`` and zero-based ``pair`` index.

    Deletes have a null body and a negative index. The last action of a truncated file also has a null
    body. A file is usually a single request body, so its lines are paired within one row to avoid a shuffle.
    """
    lines_df = spark.read.option("recursiveFileLookup", "true").text(input_dir)
    files_df = spark.read.option("recursiveFileLookup", "true").text(
        input_dir, wholetext=True
    )
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    pairs_df = _pair_lines_per_file(files_df.filter(~is_large))
    if (
        estimate_size_bytes(lines_df) > WHOLE_FILE_BYTES
        and not lines_df.filter(is_large).isEmpty()
    ):
        pairs_df = pairs_df.unionByName(
            _pair_lines_by_position(lines_df.filter(is_large))
        )
    id_cols = (
        get_json_object("action_line", f"$.{action}._id")
        for action in ("update", "delete")
    )
    return pairs_df.select(
        coalesce(*id_cols).alias("id"), "action_line", "body_line", "chunk_file", "pair"
    )


def _pair_lines_per_file(files_df: DataFrame) -> DataFrame:
    lines = split(rtrim(col("value"), lit("\r\n")), "\r?\n")
    files_df = files_df.filter(col("value").rlike(r"\S")).select(
        "_metadata.file_path", lines.alias("lines")
    )
    lines_by_type_df = files_df.select(
        col("file_path").alias("chunk_file"),
        F.filter("lines", lambda line: ~line.rlike(_DELETE_ACTION_PATTERN)).alias(
            "paired"
        ),
        F.filter("lines", lambda line: line.rlike(_DELETE_ACTION_PATTERN)).alias(
            "single"
        ),
    )
    actions_expr = """concat(
        transform(
            filter(paired, (line, at) -> at % 2 = 0),
            (line, pair) -> struct(line AS action_line, get(paired, 2 * pair + 1) AS body_line, pair)
        ),
        transform(single, (line, at) -> struct(line AS action_line, string(NULL) AS body_line, -1 - at AS pair))
    )"""
    return lines_by_type_df.selectExpr("chunk_file", f"inline({actions_expr})")


def _pair_lines_by_position(lines_df: DataFrame) -> DataFrame:
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    is_delete = col("value").rlike(_DELETE_ACTION_PATTERN)
    lines_df = lines_df.select("value", is_delete, *position_cols).toDF(
        "line", "single", "chunk_file", "block", "at"
    )
    numbered_df = with_position(
        lines_df, ["block", "at"], group=["chunk_file", "single"]
    )
    pair_index = expr("int(if(single, -position, (position - 1) DIV 2)) AS pair")
    return numbered_df.groupBy("chunk_file", pair_index).agg(
        expr("max(if(single OR position % 2 = 1, line, NULL)) AS action_line"),
        expr("max(if(single OR position % 2 = 1, NULL, line)) AS body_line"),
    )


def read_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read bulk files as ``FILE_ACTION_SCHEMA`` rows, whose ``action_id`` sorts by file name and then by line.

    ``doc`` is null, marking the action as malformed, unless both lines have the expected upsert format.
    Deletes are rejected in the same way.
    """
    body_fields = col("_members")
    is_upsert = (size(body_fields) == 2) & (
        to_json(body_fields["doc_as_upsert"]) == "true"
    )
    return with_parsed_json(read_line_pairs(spark, input_dir), "body_line").select(
        struct("chunk_file", "pair").alias("action_id"),
        col("id").alias("doc_id"),
        when(col("id").isNotNull() & is_upsert, to_json(body_fields["doc"])).alias(
            "doc"
        ),
        "action_line",
        "body_line",
    )
