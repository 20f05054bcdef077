"""Raw landing of feed batches as header CSV, one folder per load date.

Values are rendered as text before writing, so a batch read back with every
column as a string equals what the feed carried: codes keep leading zeros,
a literal ``NA`` stays ``NA``, and numbers appear in their shortest round-trip
decimal form (``42.25``, ``1100.0``). Reading never infers types; typing
happens later, by name, in staging.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# What the reader puts for a quoted empty value, to tell it from a missing one, which is not quoted.
EMPTY_TEXT = "\x00empty\x00"


def _jvm_digits_text(c: Column) -> Column:
    """Scientific text of a double's digits: the JVM's text (``1.2345678123E8``),
    shortened to 16 or 17 significant digits where those read back as the same
    double (older JVMs sometimes print one digit too many). Only used for
    magnitudes the JVM prints in scientific form."""
    jvm = c.cast("string")
    jvm_digits = F.length(F.ltrim(F.substring_index(jvm, "E", 1), F.lit("-"))) - 1
    sixteen, seventeen = F.format_string("%.15e", c), F.format_string("%.16e", c)
    return (
        F.when((jvm_digits >= 17) & (sixteen.try_cast("double") == c), F.upper(sixteen))
        .when((jvm_digits >= 18) & (seventeen.try_cast("double") == c), F.upper(seventeen))
        .otherwise(jvm)
    )


def _render_double(c: Column, text: Column) -> Column:
    """Python-style shortest text of double ``c`` given its scientific digit text ``text``."""
    mag = F.abs(c)
    mantissa = F.ltrim(F.substring_index(text, "E", 1), F.lit("-"))
    lead = F.substring_index(mantissa, ".", 1)
    frac = F.rtrim(F.substring_index(mantissa, ".", -1), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    exp_digits = F.abs(exponent).cast("string")
    scientific = F.concat(
        sign,
        lead,
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    # 1e-4 <= |x| < 1e-3: the significant digits of d.ddE-4 after "0.000"
    ten_thousandths = F.concat(sign, F.lit("0.000"), lead, frac)
    # 1e7 <= |x| < 1e16 with a fraction: exact decimal digits, trailing zeros dropped
    large = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when((c == 0) | ((mag >= F.lit(1e-3)) & (mag < F.lit(1e7))), c.cast("string"))
        .when((mag < F.lit(1e16)) & (mag >= F.lit(1e7)) & (c == F.floor(c)), F.concat(c.cast("bigint").cast("string"), F.lit(".0")))
        .when((mag >= F.lit(1e16)) | (mag < F.lit(1e-4)), scientific)
        .when(mag < F.lit(1e-3), ten_thousandths)
        .otherwise(large)
    )


def shortest_decimal_text(c: Column) -> Column:
    """Shortest round-trip text of a double in plain decimal notation (``12.0``, ``0.25``).

    Magnitudes at or above 1e16 or below 1e-4 keep scientific notation
    (``1e-05``, ``2.5e+17``), as plain digits would no longer be the shortest
    form. The JVM's own text of a double is already plain between 1e-3 and 1e7
    and for zeros, and whole numbers below 1e16 print exactly as integers;
    other magnitudes move the decimal point of the JVM's scientific text.
    For many columns at once use ``as_text``, which computes the digit text in
    a projection of its own so that generated code stays small.
    """
    return _render_double(c, _jvm_digits_text(c))


def _is_common(c: Column) -> Column:
    """Doubles whose text needs no digit rewriting (null, NaN, zero, plain range, whole numbers)."""
    mag = F.abs(c)
    return (
        c.isNull()
        | F.isnan(c)
        | (c == 0)
        | ((mag >= F.lit(1e-3)) & (mag < F.lit(1e7)))
        | ((mag < F.lit(1e16)) & (c == F.floor(c)))
    )


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text; doubles in shortest decimal form.

    The digit text of a double is computed in a projection of its own, and
    only for magnitudes that need it, so generated code stays small and the
    common values cost a plain cast.
    """
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    tag = {n: f"__digits_{i}" for i, n in enumerate(doubles)}
    staged = df.select(
        "*",
        *[
            F.when(_is_common(F.col(n).cast("double")), F.lit(None).cast("string"))
            .otherwise(_jvm_digits_text(F.col(n).cast("double")))
            .alias(tag[n])
            for n in doubles
        ],
    )
    cols = []
    for f in df.schema.fields:
        if f.name in tag:
            cols.append(_render_double(F.col(f.name).cast("double"), F.col(tag[f.name])).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return staged.select(*cols)


def landing_path(root: str, feed: str, fk_date: str) -> str:
    return f"{root.rstrip('/')}/{feed}/load={fk_date}"


def land_raw_csv(df: DataFrame, root: str, feed: str, fk_date: str) -> str:
    """Overwrite one load date's landing with ``df`` as header CSV; returns the folder."""
    target = landing_path(root, feed, fk_date)
    writer = as_text(df).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(target)
    return target


def land_batches(df: DataFrame, root: str, feed: str, date_col: str = "fk_date") -> None:
    """Land every load date of ``df`` in one write, one header-CSV folder per date.

    Only the dates present are replaced (dynamic partition overwrite), so a
    rerun of a batch overwrites its own landing and leaves the others.
    """
    text = as_text(df).withColumn("load", F.col(date_col).cast("string"))
    writer = text.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(f"{root.rstrip('/')}/{feed}")


def read_raw_csv(spark: SparkSession, folders: Iterable[str], columns: list[str]) -> DataFrame:
    """Read landed batches by header name with every column as text.

    The header is checked against ``columns``: a missing column is an error and
    extra columns are dropped. Folders are read directly, so no partition
    column is inferred from their names.
    """
    folders = list(folders)
    if not folders:
        raise ValueError("no landed batches to read")
    reader = spark.read
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    header = reader.option("inferSchema", "false").csv(folders[0]).columns
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"landed batch {folders[0]} lacks columns {missing}")
    schema = StructType([StructField(c, StringType()) for c in header])
    raw = reader.schema(schema).option("enforceSchema", "false").option("emptyValue", EMPTY_TEXT).csv(folders)
    return raw.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in columns])
