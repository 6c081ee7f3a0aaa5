"""JSON-lines change files: typed, inferred and lenient reads, batch or stream.

Landing folders may hold plain files or be laid out in ``name=value``
sub-folders; Spark's partition discovery turns the latter into columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DecimalType, DoubleType, LongType, NullType, NumericType, StringType,
                               StructField, StructType)

from changeledger.session import new_work_dir
from changeledger.sources.schemas import CORRUPT_COLUMN, EVENT_SCHEMA, EVENT_SCHEMA_WITH_CORRUPT

# An optional minus sign and digits, as the whole text.
_INTEGER_TEXT = r"^-?[0-9]+\z"

_OBJECT, _LISTED = "_json_object", "_json_list"
_READ, _PLAIN = "_read_fields", "_is_plain"


def _with_plain_fields(lines: DataFrame, fields: list[StructField]) -> DataFrame:
    """Lines with their fields as Spark's JSON reader sees them, and whether these are the whole line.

    The reader takes values of other types, repeated names and trailing text without notice.  A line that it would
    write back as it is, spaces aside, has none of these.  Then its fields can be used as read, which takes a
    fraction of the time that looking at the type of each value does.
    """
    if not fields or any(not isinstance(f.dataType, (StringType, LongType)) for f in fields):
        return lines.withColumns({_READ: F.lit(None).cast(StructType(fields)), _PLAIN: F.lit(False)})
    packed = lambda text: F.replace(text, F.lit(" "), F.lit(""))
    return (lines.withColumn(_READ, F.from_json("value", StructType(fields)))
            .withColumn(_PLAIN, F.coalesce(packed(F.col("value")) == packed(F.to_json(_READ)), F.lit(False))))


def _with_object(lines: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Non-empty lines with their JSON object, NULL unless the line is exactly one object.

    A JSON reader takes the first value of a line and ignores what follows.  Read as a list, a line with a
    second value, trailing text or a trailing comma shows.  Lines that are not ``wanted`` are not parsed.
    """
    first = F.try_variant_get(_LISTED, "$[0]", "variant")
    alone = F.try_variant_get(_LISTED, "$[1]", "variant").isNull()
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    # The list is a column of its own, so each line is parsed once.
    return (lines.where(F.length("value") > 0)
            .withColumn(_LISTED, listed if wanted is None else F.when(wanted, listed))
            .withColumn(_OBJECT, F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first))
            .drop(_LISTED))


def _field(field: StructField) -> tuple[Column, Column, Column]:
    """A field's JSON value, its value if it has the declared type, and whether it has another type."""
    path = "$['" + field.name + "']"
    raw = F.try_variant_get(_OBJECT, path, "variant")
    kind = F.schema_of_variant(raw)
    value = F.try_variant_get(_OBJECT, path, field.dataType.simpleString())
    if isinstance(field.dataType, StringType):
        value = F.when(kind == "STRING", value)
    elif isinstance(field.dataType, LongType):
        value = F.when(kind == "BIGINT", value)
    return raw, value, value.isNull() & F.coalesce(kind != "VOID", F.lit(False))


def _parse(lines: DataFrame, schema: StructType, coerce: bool = False) -> DataFrame:
    """One row for each non-empty line, with the fields of ``schema`` and the columns that folders give.

    ``coerce`` turns scalars of another JSON type into the declared one where possible.
    """
    folders = [c for c in lines.columns if c != "value"]
    fields = [f for f in schema.fields if f.name != CORRUPT_COLUMN and f.name not in folders]
    parsed = {f.name: _field(f) for f in fields}
    wrong = F.col(_OBJECT).isNull()
    for _, _, other_type in parsed.values():
        wrong = wrong | other_type
    columns = []
    for f in schema.fields:
        if f.name == CORRUPT_COLUMN:
            columns.append(F.when(~F.col(_PLAIN) & wrong, F.col("value")).alias(f.name))
        elif f.name in folders:
            columns.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = F.try_variant_get(_OBJECT, "$['" + f.name + "']", f.dataType.simpleString()) if coerce else parsed[f.name][1]
            columns.append(F.when(F.col(_PLAIN), F.col(_READ)[f.name]).otherwise(value).alias(f.name))
    return _with_object(_with_plain_fields(lines, fields), ~F.col(_PLAIN)).select(*columns, *[c for c in folders if c not in schema.fieldNames()])


def read_json_typed(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA_WITH_CORRUPT) -> DataFrame:
    """Read JSON-lines files with a declared schema.

    Each non-empty line gives one row.  A line that is not one JSON object gives all-NULL fields; a field of
    the wrong JSON type is NULL.  Both keep the line's text in ``_corrupt_record`` if the schema has it.
    """
    return _parse(spark.read.text(path), schema)


def _store_objects(lines: DataFrame) -> str:
    """Write the lines that are one JSON object to the shared folder, where Spark's own inference reads them."""
    objects = f"{new_work_dir(lines.sparkSession, 'json-objects')}/lines"
    _with_object(lines).where(F.col(_OBJECT).isNotNull()).select("value").write.text(objects)
    return objects


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Column names and types inferred from every line that is one JSON object.

    Integers infer as bigint; a single string value makes a field string; a field that is only ever NULL is
    string; objects become sorted structs.  Folder-derived columns are not part of it.
    """
    return spark.read.json(_store_objects(spark.read.option("recursiveFileLookup", "true").text(path))).schema


def _void_without_values(named: DataType, valued: DataType | None) -> DataType:
    """A type in which fields that never had a value are void; ``valued`` lacks them."""
    if isinstance(named, StructType):
        types = {f.name: f.dataType for f in valued.fields} if isinstance(valued, StructType) else {}
        return StructType([StructField(f.name, _void_without_values(f.dataType, types.get(f.name))) for f in named.fields])
    if isinstance(named, ArrayType):
        return ArrayType(_void_without_values(named.elementType, valued.elementType if isinstance(valued, ArrayType) else None))
    return NullType() if valued is None else named


def value_types(lines: DataFrame) -> StructType:
    """Like ``infer_json_schema`` for lines of text, but a field that is only ever NULL is void.

    Such a field takes the type of later values in ``wider_type``.
    """
    objects, read = _store_objects(lines), lines.sparkSession.read
    return _void_without_values(read.json(objects).schema, read.option("dropFieldIfAllNull", "true").json(objects).schema)


def wider_type(a: DataType, b: DataType) -> DataType:
    """The type that inference gives to values of both types together."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        left, right = ({f.name: f.dataType for f in t.fields} for t in (a, b))
        return StructType([StructField(n, wider_type(left.get(n, NullType()), right.get(n, NullType()))) for n in sorted({*left, *right})])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(wider_type(a.elementType, b.elementType))
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        if isinstance(a, DoubleType) or isinstance(b, DoubleType):
            return DoubleType()
        # Integers beyond bigint infer as decimals without a fraction; every bigint fits 20 digits.
        return DecimalType(max(t.precision if isinstance(t, DecimalType) else 20 for t in (a, b)), 0)
    return StringType()


def readable_type(inferred: DataType) -> DataType:
    """The type to read with: fields without any value yet are strings."""
    if isinstance(inferred, StructType):
        return StructType([StructField(f.name, readable_type(f.dataType)) for f in inferred.fields])
    if isinstance(inferred, ArrayType):
        return ArrayType(readable_type(inferred.elementType))
    return StringType() if isinstance(inferred, NullType) else inferred


def schema_fields(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows of (field_name, data_type)."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field_name string, data_type string")


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read with the inferred schema: the first pass infers, the second reads."""
    return _parse(spark.read.text(path), infer_json_schema(spark, path), coerce=True)


def read_json_lenient(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA,
                      numeric: tuple[str, ...] = ("sequence_num",)) -> DataFrame:
    """Read change files, accepting numbers written as JSON strings.

    Numeric fields take a JSON integer, or a string of an optional minus sign and digits, that fits the
    declared type; anything else is NULL.  Lines that are not one JSON object are dropped.
    """
    lines = _with_object(spark.read.text(path)).where(F.col(_OBJECT).isNotNull())
    columns = []
    for f in schema.fields:
        raw, value, _ = _field(f)
        if f.name in numeric:
            text = F.when(F.schema_of_variant(raw).isin("STRING", "BIGINT"), F.try_variant_get(_OBJECT, "$['" + f.name + "']", "string"))
            value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast(f.dataType))
        columns.append(value.alias(f.name))
    return lines.select(*columns, *[c for c in lines.columns if c not in ("value", _OBJECT, *schema.fieldNames())])


def read_json_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None, coerce: bool = False) -> DataFrame:
    """New files of a landing folder as a stream, read with a declared schema as in ``read_json_typed``.

    Each file is read once; progress lives in the writing query's checkpoint.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _parse(reader.text(path), schema, coerce).select(*schema.fieldNames())
