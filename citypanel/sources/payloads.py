"""Decoding of stored API responses into rows.

Responses land in tables with ``payload STRING``, ``status INT`` (NULL when
the request raised) and the request's key. Everything here runs on the
executors with ``from_json`` and friends; a payload of the wrong shape yields
no rows instead of failing the job. Open-ended JSON objects are read as
``map<string,string>`` and cast to their target types, so a JSON number keeps
its value whatever text Spark uses for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypanel.functions.dates import parse_local_timestamp
from citypanel.operators.cleaning import history_end
from citypanel.session import checkpoint_dir

# Features per full page of the paged feature service.
PAGE_SIZE = 1000

STRING_MAP = T.MapType(T.StringType(), T.StringType())
_FEATURES_TYPE = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("attributes", STRING_MAP),
        T.StructField("geometry", STRING_MAP),
    ]))),
])


def latest_responses(responses: DataFrame, source: str, key: str = "request_key") -> DataFrame:
    """The most recently fetched response per request key of one source."""
    rows = responses.filter(F.col("source") == source)
    latest = rows.groupBy(key).agg(F.max(F.struct("fetched_at", "status", "payload")).alias("_r"))
    return latest.select(key, F.col("_r.fetched_at").alias("fetched_at"), F.col("_r.status").alias("status"),
                         F.col("_r.payload").alias("payload"))


def _top_level_keys(payload: Column) -> Column:
    """Top-level member names of a JSON object; NULL when the text is not an object."""
    return F.json_object_keys(payload)


# ---------------------------------------------------------------------------
# Paged feature service.
# ---------------------------------------------------------------------------

def page_features(payload: Column) -> Column:
    """Number of features of a page; NULL without a ``features`` array or with an ``error`` member."""
    fine = F.coalesce(~F.array_contains(_top_level_keys(payload), "error"), F.lit(False))
    return F.when(fine, F.json_array_length(F.get_json_object(payload, "$.features")))


def page_status(pages: DataFrame, group: Sequence[str] = ("service", "layer"),
                page_size: int = PAGE_SIZE) -> DataFrame:
    """Per stored page: its feature count, whether it is usable and whether it is kept.

    A page is usable (``ok``) when its status is 200 and its payload is a JSON
    object with a ``features`` array and no ``error`` member. Pages of a group
    are taken in offset order up to and including the first one with fewer
    than ``page_size`` features (a failed page counts as short); later pages
    are not kept.

    Only this small per-page metadata is aggregated per group. It is
    checkpointed, so the payloads are read for it once. The first short
    offset is a grouped minimum joined back, so no group is sorted in one task.
    """
    checkpoint_dir(pages.sparkSession)
    count = page_features(F.col("payload"))
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & count.isNotNull() & F.col("offset").isNotNull()
    meta = pages.select(*group, "offset", ok.alias("ok"),
                        F.when(ok, count).otherwise(F.lit(0)).alias("n_features")).checkpoint()
    first_short = meta.groupBy(*group).agg(
        F.min(F.when(F.col("n_features") < page_size, F.col("offset"))).alias("_first_short"))
    kept = (F.col("_first_short").isNull() | (F.col("offset") <= F.col("_first_short"))
            | F.col("offset").isNull())
    return meta.join(first_short, list(group), "inner").withColumn("kept", kept).drop("_first_short")


def group_usability(status: DataFrame, group: Sequence[str] = ("service", "layer"),
                    page_size: int = PAGE_SIZE) -> DataFrame:
    """Per group: stored pages, kept pages, whether it is usable and its feature count.

    A group is usable when every kept page is ok and the kept offsets are
    exactly ``0, page_size, 2 * page_size, ...`` with none repeated, so a
    missing or repeated page makes the whole group unusable. This is decided
    from counts, the offsets' range and a distinct count, all partial
    aggregates, instead of ranking the pages of a group.
    """
    kept = F.col("kept")
    kept_offset = F.when(kept, F.col("offset"))
    agg = status.groupBy(*group).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(kept, F.lit(1))).alias("kept_pages"),
        F.count(kept_offset).alias("_kept_offsets"),
        F.countDistinct(kept_offset).alias("_distinct_offsets"),
        F.min(kept_offset).alias("_lowest"),
        F.max(kept_offset).alias("_highest"),
        F.min(F.when(kept, F.col("ok") & (F.col("offset") % page_size == 0))).alias("_all_ok"),
        F.sum(F.when(kept, F.col("n_features"))).alias("_features"))
    usable = F.coalesce(
        F.col("_all_ok") & (F.col("_kept_offsets") == F.col("kept_pages"))
        & (F.col("_distinct_offsets") == F.col("kept_pages")) & (F.col("_lowest") == 0)
        & (F.col("_highest") == (F.col("kept_pages") - 1) * page_size), F.lit(False))
    return agg.select(*group, "pages", "kept_pages", usable.alias("usable"),
                      F.when(usable, F.col("_features")).otherwise(F.lit(0)).cast("long").alias("features"))


def layer_completeness(pages: DataFrame, group: Sequence[str] = ("service", "layer"),
                       page_size: int = PAGE_SIZE) -> DataFrame:
    """Per group: stored pages, kept pages, whether it is usable and its feature count."""
    return group_usability(page_status(pages, group, page_size), group, page_size)


def complete_pages(pages: DataFrame, layer: int, group: Sequence[str] = ("service",),
                   page_size: int = PAGE_SIZE) -> DataFrame:
    """Kept pages of usable groups of one layer, with their parsed features.

    Page keys are decided on metadata; the payloads of the chosen pages are
    then parsed where they are stored.
    """
    of_layer = pages.filter(F.col("layer") == layer)
    status = page_status(of_layer, group, page_size)
    usable = group_usability(status, group, page_size).filter(F.col("usable")).select(*group)
    chosen = status.filter(F.col("kept")).join(usable, list(group), "left_semi").select(*group, "offset")
    kept_pages = of_layer.join(chosen, [*group, "offset"], "left_semi")
    return kept_pages.select(*group, "offset", F.from_json("payload", _FEATURES_TYPE)["features"].alias("features"))


def flatten_features(pages: DataFrame, fields: Mapping[str, T.DataType | str],
                     keep: Sequence[str] = ("service",)) -> DataFrame:
    """One row per feature: attribute values, geometry members replacing same-named ones.

    ``fields`` maps each output column to its type; absent fields are NULL and
    values that do not convert are NULL.
    """
    feats = pages.select(*keep, F.explode("features").alias("_f"))
    attrs, geom = F.col("_f.attributes"), F.col("_f.geometry")
    cols = []
    for name, dtype in fields.items():
        value = F.when(F.coalesce(F.map_contains_key(geom, F.lit(name)), F.lit(False)),
                       F.try_element_at(geom, F.lit(name))) \
            .otherwise(F.try_element_at(attrs, F.lit(name)))
        cols.append(value.try_cast(dtype).alias(name))
    return feats.select(*keep, *cols)


# ---------------------------------------------------------------------------
# Map elements with open-ended tags.
# ---------------------------------------------------------------------------

BASE_COLUMNS = ("osm_id", "lat", "lon", "tags")


def widen_tags(elements: DataFrame, keys: Sequence[str], tags: str = "tag_map") -> DataFrame:
    """One row per element: ``osm_id``, ``lat``, ``lon``, one text column per key of ``keys``, all tags as JSON.

    ``elements`` carries the parsed tag map in ``tags``. Tag keys are open-ended, so only the named ones
    become columns; a key whose column would clash with another, in any case, is refused. Absent tags
    are NULL; a ``lat`` or ``lon`` tag replaces the element's coordinate.
    """
    taken = set(BASE_COLUMNS)
    for key in keys:
        if key.lower() in taken:
            raise ValueError(f"tag {key!r} cannot be a column: the name is taken")
        taken.add(key.lower())

    def tag(key: str) -> Column:
        return F.try_element_at(F.col(tags), F.lit(key))

    def coordinate(name: str) -> Column:
        return F.when(F.map_contains_key(F.col(tags), name), tag(name).try_cast("double")).otherwise(F.col(name)).alias(name)

    return elements.select("osm_id", coordinate("lat"), coordinate("lon"), *(tag(k).alias(k) for k in keys),
                           F.to_json(tags).alias("tags"))


# ---------------------------------------------------------------------------
# Census indicator responses.
# ---------------------------------------------------------------------------

_RECORDS = T.ArrayType(STRING_MAP)


def _member(map_col: str, key: str) -> Column:
    """One member of a parsed JSON object, NULL when absent."""
    return F.try_element_at(F.col(map_col), F.lit(key))


_YEAR_RECORDS = T.MapType(T.StringType(), _RECORDS)

CENSUS_RECORD_FIELDS = ("geocod", "dim_3", "dim_3_t", "dim_4", "dim_5", "valor")


def indicator_records(payload: Column) -> Column:
    """Records of an indicator response with their year, as one array; NULL for other payloads.

    Shapes: the first item's ``Dados`` is an object year -> records (stamped with the year), or a list of
    records (no year); otherwise the payload itself is the record list.
    """
    def of_year(records: Column, year: Column) -> Column:
        return F.transform(records, lambda record: F.struct(year.alias("year"), record.alias("record")))

    dados = F.get_json_object(payload, "$[0].Dados")
    none = F.lit(None).cast("string")
    by_year = F.transform(F.map_entries(F.from_json(dados, _YEAR_RECORDS)), lambda e: of_year(
        F.coalesce(e["value"], F.array().cast(_RECORDS)), e["key"]))
    return (F.when(F.ltrim(dados).startswith("{"), F.flatten(by_year))
            .when(F.ltrim(dados).startswith("["), of_year(F.from_json(dados, _RECORDS), none))
            .when(dados.isNull() & F.ltrim(payload).startswith("["), of_year(F.from_json(payload, _RECORDS), none)))


def unnest_indicator(responses: DataFrame) -> DataFrame:
    """Census cells of indicator responses, one row per record; ``valor`` is read as a whole number."""
    records = (responses.select("indicator", "region", F.explode(indicator_records(F.col("payload"))).alias("_r"))
               .select("indicator", "region", F.col("_r.year").alias("ano_referencia"), F.col("_r.record").alias("_rec")))
    valor = F.bround(_member("_rec", "valor").try_cast("decimal(38,6)"), 0).try_cast("long")
    return records.select("indicator", "region",
                          *[_member("_rec", k).alias(k) for k in ("geocod", "dim_3", "dim_3_t", "dim_4", "dim_5")],
                          valor.alias("valor"), "ano_referencia")


# ---------------------------------------------------------------------------
# Hourly weather series.
# ---------------------------------------------------------------------------

SERIES_ARRAYS = {
    "time": ("datetime", T.StringType()),
    "temperature_2m": ("temperatura_c", T.DoubleType()),
    "rain": ("chuva_mm", T.DoubleType()),
    "wind_speed_10m": ("vento_kmh", T.DoubleType()),
    "relative_humidity_2m": ("umidade_relativa", T.DoubleType()),
}


HOURLY_TYPE = T.StructType([T.StructField("hourly", T.StructType(
    [T.StructField(k, T.ArrayType(t)) for k, (_, t) in SERIES_ARRAYS.items()]))])


def complete_series(doc: Column) -> Column:
    """Whether a parsed response has all hourly arrays, equally long."""
    sizes = [F.size(doc["hourly"][k]) for k in SERIES_ARRAYS]
    complete = sizes[0] >= 0
    for size in sizes[1:]:
        complete = complete & (size == sizes[0])
    return F.coalesce(complete, F.lit(False))


def zip_series(responses: DataFrame, place: str = "concelho") -> DataFrame:
    """One row per position of a response's parallel hourly arrays.

    A response without ``hourly``, with a missing array or with arrays of
    unequal length gives no rows. NULL readings are kept.
    """
    valid = responses.select(place, F.from_json("payload", HOURLY_TYPE).alias("_doc")).filter(
        complete_series(F.col("_doc")))
    arrays = [F.col(f"_doc.hourly.{k}").alias(k) for k in SERIES_ARRAYS]
    zipped = valid.select(place, F.explode(F.arrays_zip(*arrays)).alias("_z"))
    return zipped.select(
        parse_local_timestamp(F.col("_z.time")).alias("datetime"),
        F.col("_z.temperature_2m").alias("temperatura_c"),
        F.col("_z.rain").alias("chuva_mm"),
        F.col("_z.wind_speed_10m").alias("vento_kmh"),
        F.bround(F.col("_z.relative_humidity_2m"), 0).try_cast("int").alias("umidade_relativa"),
        F.col(place).alias(place),
    )


def series_window(rows: DataFrame, ts: str, start_year: int, end_year: int, today: dt.date) -> DataFrame:
    """Rows from 1 January of ``start_year`` to the history end (see ``history_end``)."""
    return rows.filter(F.col(ts).between(*series_bounds(start_year, end_year, today)))


def series_bounds(start_year: int, end_year: int, today: dt.date) -> tuple[Column, Column]:
    """First and last moment of the history window."""
    first, last = dt.datetime(start_year, 1, 1), dt.datetime.combine(history_end(end_year, today), dt.time.max)
    return F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Geography responses.
# ---------------------------------------------------------------------------

def code_from(obj: Column) -> Column:
    """``codigoine`` when the member exists, else ``ine`` when it exists, else NULL."""
    return F.when(F.map_contains_key(obj, "codigoine"), F.try_element_at(obj, F.lit("codigoine"))) \
        .when(F.map_contains_key(obj, "ine"), F.try_element_at(obj, F.lit("ine")))


def parent_items(payload: Column) -> Column:
    """Items of a municipality list, as text."""
    return F.from_json(payload, T.StructType([T.StructField("municipios", T.ArrayType(T.StringType()))]))["municipios"]


def parent_name(item: Column) -> Column:
    """Name in a municipality-list item: the item itself, or the ``nome`` of an object."""
    return F.when(_top_level_keys(item).isNotNull(), F.get_json_object(item, "$.nome")).otherwise(item)


def parse_parents(lists: DataFrame) -> DataFrame:
    """Municipalities from municipality-list payloads, in list order.

    An item is a name string or an object with ``nome`` and optionally
    ``codigoine`` / ``ine``. Items without a name are skipped.
    """
    exploded = lists.select(F.posexplode(parent_items(F.col("payload"))).alias("pos", "_item"))
    is_object = _top_level_keys(F.col("_item")).isNotNull()
    obj = F.from_json("_item", STRING_MAP)
    named = exploded.select(
        "pos",
        parent_name(F.col("_item")).alias("name"),
        F.when(is_object, code_from(obj)).alias("code"))
    return named.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def backfill_code(parents: DataFrame, details: DataFrame, placeholder: str = "N/A") -> DataFrame:
    """Fill a NULL or empty code from the municipality-detail response of the same name.

    The detail gives ``codigoine``, else ``ine``, else the placeholder; a raised
    (or missing) request gives the placeholder; a non-200 status leaves the code.
    """
    d = details.select(F.col("request_key").alias("_name"), F.col("status").alias("_status"),
                       F.from_json("payload", STRING_MAP).alias("_detail"))
    joined = parents.join(d, parents["name"] == d["_name"], "left")
    needs = F.col("code").isNull() | (F.col("code") == "")
    detail = F.col("_detail")
    from_detail = (F.when(F.map_contains_key(detail, "codigoine"), F.try_element_at(detail, F.lit("codigoine")))
                   .when(F.map_contains_key(detail, "ine"), F.try_element_at(detail, F.lit("ine")))
                   .otherwise(F.lit(placeholder)))
    filled = (F.when(~needs, F.col("code"))
              .when(F.col("_status").isNull(), F.lit(placeholder))
              .when(F.col("_status") == 200, from_detail)
              .otherwise(F.col("code")))
    return joined.select("pos", "name", filled.alias("code"))


def child_items(payload: Column) -> Column:
    """Names in a parish list: a bare list, or one under ``freguesias``, else ``results``."""
    names = T.ArrayType(T.StringType())
    obj = F.from_json(payload, STRING_MAP)
    key = F.when(F.map_contains_key(obj, "freguesias"), "freguesias").otherwise("results")
    return (F.when(F.trim(payload).startswith("["), F.from_json(payload, names))
            .otherwise(F.from_json(F.try_element_at(obj, key), names)))


def expand_children(parents: DataFrame, children: DataFrame, district: str = "LISBOA",
                    placeholder: str = "N/A") -> DataFrame:
    """One row per parish of each municipality.

    The parish list is a bare list or sits under ``freguesias``, else
    ``results``. A raised (or missing) request drops the municipality; a
    non-200 status or an empty list gives one placeholder row.
    """
    c = children.select(F.col("request_key").alias("_name"), F.col("status").alias("_status"),
                        F.col("payload").alias("_payload"))
    joined = parents.join(c, parents["name"] == c["_name"], "inner").filter(F.col("_status").isNotNull())
    listed = F.when(F.col("_status") == 200, child_items(F.col("_payload")))
    with_list = joined.select("pos", "name", "code", listed.alias("_list"))
    rows = with_list.select("pos", "name", "code", F.posexplode_outer(
        F.when(F.size(F.col("_list")) > 0, F.col("_list"))).alias("child_pos", "child"))
    return rows.select(
        "pos", "child_pos",
        F.col("code").alias("codigoine"),
        F.lit(district).alias("distrito"),
        F.upper(F.col("name")).alias("concelho"),
        F.coalesce(F.col("child"), F.lit(placeholder)).alias("freguesia"))


# ---------------------------------------------------------------------------
# Catalog and geocoder responses.
# ---------------------------------------------------------------------------

# Resource formats in order of preference: spreadsheets first, then CSV.
SPREADSHEET_FORMATS = ("xlsx", "xls", "excel")
TEXT_TABLE_FORMATS = ("csv",)

_CATALOG_TYPE = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("result", T.StructType([
        T.StructField("resources", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("format", T.StringType()),
            T.StructField("url", T.StringType()),
        ]))),
    ])),
])


def pick_resource(catalog: DataFrame, key: str = "request_key") -> DataFrame:
    """Per package with ``success`` true: the first spreadsheet resource, else the first CSV."""
    doc = F.from_json("payload", _CATALOG_TYPE)
    ok = catalog.select(key, doc.alias("_doc")).filter(F.coalesce(F.col("_doc.success"), F.lit(False)))
    res = ok.select(key, F.posexplode("_doc.result.resources").alias("pos", "_r"))
    fmt = F.lower(F.col("_r.format"))
    tier = F.when(fmt.isin(*SPREADSHEET_FORMATS), F.lit(0)).when(fmt.isin(*TEXT_TABLE_FORMATS), F.lit(1))
    ranked = res.select(key, "pos", "_r", tier.alias("tier")).filter(F.col("tier").isNotNull())
    best = ranked.groupBy(key).agg(F.min_by(F.col("_r"), F.struct("tier", "pos")).alias("_best"))
    return best.select(F.col(key).alias("dataset"), F.col("_best.name").alias("name"),
                       F.col("_best.format").alias("format"), F.col("_best.url").alias("url"))


_HITS_TYPE = T.ArrayType(T.StructType([T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType())]))


def hit_coordinates(payload: Column) -> tuple[Column, Column]:
    """Latitude and longitude of the first hit of a geocoder response."""
    first = F.get(F.from_json(payload, _HITS_TYPE), 0)
    return first["lat"].try_cast("double"), first["lon"].try_cast("double")


def usable_place(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are there and neither is zero."""
    return F.coalesce((lat != 0) & (lon != 0), F.lit(False))


def first_coordinates(responses: DataFrame, key: str = "request_key") -> DataFrame:
    """Per place: the first hit's coordinates as numbers; no row without a usable first hit."""
    lat, lon = hit_coordinates(F.col("payload"))
    rows = responses.select(F.col(key).alias("place"), lat.alias("latitude"), lon.alias("longitude"))
    return rows.filter(usable_place(F.col("latitude"), F.col("longitude")))
