"""JSON Lines files on disk: landing raw lines as files and scanning them three ways.

* :func:`scan_json_inferred` infers the schema and keeps an unparseable line as
  a row carrying only its text in ``_corrupt_record``; fields whose names differ
  only in case stay apart;
* :func:`scan_json_skip_malformed` reads every declared field as text, skips
  lines that are not JSON and casts afterwards, so a bad value becomes NULL
  instead of dropping its row;
* :func:`scan_json_strict` fails the run on the first bad line.

Blank lines are ignored by all three.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def write_lines_as_files(lines: DataFrame, path: str, partition_by: str = "ingest_date") -> None:
    """Land raw lines as text files, one folder per ``partition_by`` value (replacing the folder)."""
    lines.select("value", partition_by).write.mode("overwrite").partitionBy(partition_by).text(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with an inferred schema; bad lines keep only their text.

    Senders may spell a field in several ways, such as ``timestamp`` and
    ``timeStamp``, but columns may not differ only in case.  Then each further
    spelling gets a column with a number, so no value is lost.  Fractions in a
    column of texts are then written in Spark's way, such as ``1.7E9``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    try:
        return reader.json(path)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    lines = spark.read.text(path)
    schema = reader.json(lines.select("value").rdd.map(lambda line: line[0])).schema
    folders = [c for c in lines.columns if c != "value"]  # their values replace fields of the same name
    taken = {CORRUPT, *(c.lower() for c in folders)}
    stored = _merge_repeats(StructType([f for f in schema if f.name.lower() not in taken]))
    named = _distinct_names(stored)

    # the file reader finds columns by name, regardless of case; in a parsed object they have a place
    objects = F.from_json("value", ArrayType(stored)).cast(ArrayType(named))  # a line may hold an array of objects
    none = F.array(F.lit(None).cast(named))
    rows = (lines.where(F.col("value").rlike(r"[^ \t\r\n]")).withColumn("objects", objects)
            .select(*folders, F.when(F.col("objects").isNull(), F.col("value")).alias(CORRUPT),
                    F.inline(F.coalesce("objects", none))))
    fields = sorted([*zip(stored.names, named.names), *((c, c) for c in schema.names if c == CORRUPT)])
    quoted = ["`" + name.replace("`", "``") + "`" for _, name in fields]
    return rows.select(*quoted, *folders)


def _merge_repeats(kind: DataType) -> DataType:
    """The type with each field name once; a repeated field of several types is text."""
    if isinstance(kind, ArrayType):
        return ArrayType(_merge_repeats(kind.elementType))
    if not isinstance(kind, StructType):
        return kind
    types: dict[str, DataType] = {}
    for f in kind:
        found = _merge_repeats(f.dataType)
        types[f.name] = found if types.get(f.name, found) == found else StringType()
    return StructType([StructField(name, t) for name, t in types.items()])


def _distinct_names(kind: DataType) -> DataType:
    """The type with field names that differ in more than case: ``timeStamp_2`` beside ``timestamp``.

    The last of several spellings stays as it is; in a sorted schema that is the
    one with more small letters.
    """
    if isinstance(kind, ArrayType):
        return ArrayType(_distinct_names(kind.elementType))
    if not isinstance(kind, StructType):
        return kind
    kept = {name.lower(): name for name in kind.names}
    taken, fields = {*kept}, []
    for f in kind:
        name, n = f.name, 2
        if kept[name.lower()] != name:
            while (name := f"{f.name}_{n}").lower() in taken:
                n += 1
            taken.add(name.lower())
        fields.append(StructField(name, _distinct_names(f.dataType)))
    return StructType(fields)


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def scan_json_skip_malformed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, skipping lines that are not JSON; wrong value types become NULL."""
    raw = spark.read.schema(_as_text(schema)).option("mode", "DROPMALFORMED").json(path)
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_json_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared schema and fail on the first malformed line."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
