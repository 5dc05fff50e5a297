"""Parsing of raw gauge API responses, whose bodies are JSON with UTC timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from raintide import schemas
from raintide.config import LOCAL_ZONE
from raintide.functions import clock, parsing
from raintide.functions.nulls import all_not_null
from raintide.operators.workload import ensure_min_partitions, with_columns_once

# Message the API returns for a gauge with no data.
NO_RESULT_TEXT = "Nenhum resultado foi encontrado"

MIN_HTTP_ERROR_STATUS = 400

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"


def is_failed_response() -> Column:
    """Return whether the request got an HTTP error or no response."""
    return F.col("http_status").isNull() | (
        F.col("http_status") >= MIN_HTTP_ERROR_STATUS
    )


def _parse_strict_json_array(text: Column, element_type: DataType) -> Column:
    """Parse ``text`` as an array, returning null unless it is exactly one complete JSON array.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text in an
    outer array forces it to read on to a sentinel, a hash that the text itself cannot contain.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',[{"Info":"'), sentinel, F.lit('"}]]')
    )

    def unwrap_if_valid(outer_array: Column) -> Column:
        ends_with_sentinel = F.get(outer_array, 1).cast("string").contains(sentinel)
        return F.when((F.size(outer_array) == 2) & ends_with_sentinel, outer_array[0])

    parsed = F.from_json(
        wrapped_json, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def _parse_json_items(array_text: Column) -> Column:
    """Parse a JSON array of objects, falling back to per-element parsing for mixed-type arrays."""
    fallback_items = F.transform(
        _parse_strict_json_array(array_text, VariantType()),
        lambda element: F.from_json(
            F.to_json(element), schemas.RESPONSE_ITEM_SCHEMA, _STRICT_JSON_OPTIONS
        ),
    )
    return F.coalesce(
        _parse_strict_json_array(array_text, schemas.RESPONSE_ITEM_SCHEMA),
        fallback_items,
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if its body is valid, the parsed ``items``."""
    body = F.col("body")
    items = F.col("items")
    is_object = F.col("opening") == "{"
    first_char = F.substring(F.ltrim(body, F.lit(_JSON_WHITESPACE)), 1, 1)
    array_text = F.when(F.col("opening") == "[", body).when(
        is_object, F.concat(F.lit("["), body, F.lit("]"))
    )
    prepared_df = ensure_min_partitions(responses).withColumn("opening", first_char)
    parsed_df = with_columns_once(
        prepared_df, items=F.when(~is_failed_response(), _parse_json_items(array_text))
    )

    info_message = F.when(is_object, F.get(items, 0)["Info"])
    outcome = (
        F.when(is_failed_response(), "failed")
        .when(items.isNull(), "unparseable")
        .when((F.size(items) == 0) | (is_object & ~body.contains('"')), "empty")
        .when(info_message.contains(NO_RESULT_TEXT), "no_result")
        .when(info_message.isNotNull(), "notice")
        .otherwise("readings")
    )
    return (
        parsed_df.withColumn("items", F.when(~is_object | (F.size(items) == 1), items))
        .withColumn("outcome", outcome)
        .drop("opening")
    )


def explode_responses(responses: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per JSON object, typed as in ``schemas.READING_SCHEMA`` and in local time.

    A response with no objects yields one row of nulls, so a single pass supports both loading and
    reporting. ``item_no`` is 1-based, ``raw_time`` is the unparsed timestamp, ``asked_for`` is the
    requested gauge and ``landed_date`` is the local date on which the response was ingested.
    """
    item = F.col("item")
    utc_time = parsing.parse_time(item["datahora"], whole_seconds=True)
    exploded_df = (
        parse_responses(responses)
        .withColumn("landed_date", clock.local_date(F.col("landed_at"), timezone))
        .withColumnRenamed("codestacao", "asked_for")
        .select("*", F.posexplode_outer("items").alias("place", "item"))
    )
    return with_columns_once(
        exploded_df, datahora=clock.to_local(utc_time, timezone)
    ).select(
        "seq",
        (F.col("place") + 1).alias("item_no"),
        "asked_for",
        "outcome",
        "landed_date",
        item["datahora"].alias("raw_time"),
        item["codestacao"].alias("codestacao"),
        "datahora",
        item["cidade"].alias("cidade"),
        parsing.parse_integer(item["id_sensor"]).alias("id_sensor"),
        parsing.finite_or_null(item["latitude"]).alias("latitude"),
        parsing.finite_or_null(item["longitude"]).alias("longitude"),
        item["nome"].alias("nome"),
        parsing.finite_or_null(item["offset"]).alias("sensor_offset"),
        parsing.parse_integer(item["qualificacao"]).alias("qualificacao"),
        item["uf"].alias("uf"),
        parsing.parse_number(item["valor"]).alias("valor"),
    )


def extract_readings(responses: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return the response items with a gauge code and a valid timestamp, without deduplicating."""
    return (
        explode_responses(responses, timezone)
        .filter(all_not_null(*schemas.READING_KEY))
        .select("seq", "item_no", *schemas.READING_SCHEMA.names, "landed_date")
    )
