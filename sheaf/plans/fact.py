"""The crop production fact: one area's observations with yearly keys attached."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.operators.aggregates import distinct_rows
from sheaf.operators.joins import lookup_join
from sheaf.operators.keys import with_ordered_ids
from sheaf.schema import CROP_PRODUCTION
from sheaf.session import materialize
from sheaf.tables.warehouse import Warehouse

DEFAULT_AREA = "Republic of Calvera"

_DISTINCT = [
    "item_code",
    "element_code",
    "year",
    "value",
    "flag_code",
    "note",
    "chem_production_id",
    "temperature_id",
]
FACT_ORDER = [
    "year",
    "item_code",
    "element_code",
    "value",
    "flag_code",
    "note",
    "chem_production_id",
    "temperature_id",
]


def fact_observations(
    crop: DataFrame, temperature: DataFrame, chem_index: DataFrame, area: str = DEFAULT_AREA
) -> DataFrame:
    """Distinct observations of ``area`` with the keys of their year and their ``note``, not yet numbered."""
    rows = crop.where(F.col("area") == F.lit(area)).select(
        "item_code", "element_code", "year", "value", "flag_code", "note"
    )
    temp_keys = temperature.select("year", "temperature_id")
    chem_keys = chem_index.select("year", F.col("production_id").alias("chem_production_id"))
    joined = lookup_join(lookup_join(rows, chem_keys, "year"), temp_keys, "year")
    # Counting reads one column of the rows.
    return distinct_rows(joined.select(*_DISTINCT), ["item_code", "element_code", "year"], rows.count())


def crop_fact(
    crop: DataFrame,
    temperature: DataFrame,
    chem_index: DataFrame,
    area: str = DEFAULT_AREA,
    with_ids: bool = True,
) -> DataFrame:
    """Build ``crop_production`` for ``area`` (exact match, every year).

    Each row gets the temperature and index keys of its year (NULL when
    absent; several index rows for a year repeat the row).  Rows are made
    distinct over the selected columns including ``note``, numbered in
    ``FACT_ORDER``, and ``note`` is dropped, so rows that differ only in
    ``note`` both stay.  The yearly dimensions are replicated after a size
    check, so fact rows never move for the lookups; the only shuffles are the
    ``distinct`` and the sort of the numbering.

    With ``with_ids=False`` the rows are the same but ``crop_production_id``
    is not computed: analyses that never read the key skip the global sort.
    """
    distinct = fact_observations(crop, temperature, chem_index, area)
    if not with_ids:
        return distinct.select(*[c for c in CROP_PRODUCTION.columns if c != "crop_production_id"])
    keyed = with_ordered_ids(distinct, "crop_production_id", FACT_ORDER)
    return keyed.select(*CROP_PRODUCTION.columns)


ALL_AREAS_ORDER = [
    "area_code",
    "year",
    "item_code",
    "element_code",
    "value",
    "flag_code",
    "note",
    "chem_production_id",
    "temperature_id",
]


def all_areas_fact(
    crop: DataFrame, temperature: DataFrame, chem_index: DataFrame, area_countries: DataFrame
) -> DataFrame:
    """The crop production fact of every area, each with its own country's yearly temperature.

    ``temperature`` holds ``temperature_id, country, year`` for all countries.  An area
    without a country, or a year without a temperature, keeps its rows with a NULL key.
    Rows are made distinct with their ``note``, numbered, and the note is dropped.
    """
    countries = area_countries.select(F.col("area_code").cast("int").alias("area_code"), "country")
    temp_keys = temperature.select("country", "year", "temperature_id")
    chem_keys = chem_index.select("year", F.col("production_id").alias("chem_production_id"))
    with_country = lookup_join(crop, countries, "area_code")
    joined = lookup_join(lookup_join(with_country, temp_keys, ["country", "year"]), chem_keys, "year")
    observation = ["area_code", "item_code", "element_code", "year"]
    distinct = distinct_rows(joined.select(*ALL_AREAS_ORDER), observation, crop.count())
    keyed = with_ordered_ids(distinct, "crop_production_id", ALL_AREAS_ORDER)
    return keyed.select(
        "crop_production_id", "area_code", "item_code", "element_code", "year", "value", "flag_code",
        "chem_production_id", "temperature_id",
    )


def append_to_fact(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch rows numbered after the existing table's largest key.

    ``batch`` has the fact columns without ``crop_production_id``; its rows
    are numbered in fact order (minus ``note``), with no deduplication
    against ``existing``.
    """
    top = existing.agg(F.max("crop_production_id").alias("m")).first()["m"]
    start = 0 if top is None else int(top) + 1
    order = [c for c in FACT_ORDER if c != "note"]
    return with_ordered_ids(batch, "crop_production_id", order, start=start).select(
        *CROP_PRODUCTION.columns
    )


NOTED = "crop_production_noted"
_DELIVERED = "crop_production_delivered"


def _ledger(warehouse: Warehouse, folders: list[str]) -> dict:
    """The next free key of the merged fact, and for each delivery the folders that hold the keys of its rows."""
    note = warehouse.notes().get(NOTED)
    if note:
        return json.loads(note)
    if not folders:
        return {"next_id": 0, "deliveries": {}}
    # Rows stored without a record of their delivery belong to the one without a name.
    last = warehouse.read(NOTED).agg(F.max("crop_production_id")).first()[0]
    return {"next_id": 0 if last is None else last + 1, "deliveries": {"": folders}}


def _publish_fact(warehouse: Warehouse, run: str, folders: list[str], before: dict, ledger: dict) -> DataFrame:
    """Publish the merged fact and its deliveries, unless they changed since ``before``; the fact."""
    tables = {NOTED: folders, _DELIVERED: [path for paths in ledger["deliveries"].values() for path in paths]}
    unchanged = {name: before.get(name, []) for name in tables}
    warehouse.publish(tables, run, unchanged, notes={NOTED: json.dumps(ledger)})
    return warehouse.read(NOTED).select(*CROP_PRODUCTION.columns)


def merge_delivery(warehouse: Warehouse, observations: DataFrame, delivery: str = "") -> DataFrame:
    """The stored fact after adding the ``observations`` it lacks (see ``fact_observations``).

    Known rows keep their keys and their files; new ones are numbered after every key ever given
    and stored beside them.  Only the years of the delivery are compared.  The table,
    ``crop_production_noted``, keeps the notes, without which two observations could not be told
    apart.  Which rows came with ``delivery`` is stored too, so that it can be withdrawn;
    deliveries of the same name are one.  A merge that fails adds nothing.
    """
    before = warehouse.published()
    folders = before.get(NOTED, [])
    ledger = _ledger(warehouse, folders)
    rows = materialize(observations, "delivery").withColumn("known_id", F.lit(None).cast("bigint"))
    if folders:
        first, last = rows.agg(F.min("year"), F.max("year")).first()
        stored = warehouse.read(NOTED).where(F.col("year").between(first, last) | F.col("year").isNull())
        same = [rows[c].eqNullSafe(stored[c]) for c in _DISTINCT]
        found = rows.join(stored, same, "left").select(*[rows[c] for c in _DISTINCT], stored.crop_production_id)
        rows = materialize(found.withColumnRenamed("crop_production_id", "known_id"), "delivery-known")
    new = rows.where("known_id IS NULL").select(*_DISTINCT)
    ids = rows.where("known_id IS NOT NULL").select(F.col("known_id").alias("crop_production_id"))
    with warehouse.running() as run:
        after = folders
        if not folders or not new.isEmpty():
            numbered = with_ordered_ids(new, "crop_production_id", FACT_ORDER, start=ledger["next_id"])
            path = warehouse.write(run, NOTED, numbered, CROP_PRODUCTION.sort_by, (), CROP_PRODUCTION.distribute_by)
            added = warehouse.read_run(run, NOTED).select("crop_production_id")
            ledger["next_id"] += added.count()
            ids, after = ids.unionByName(added), [*folders, path]
        ledger["deliveries"].setdefault(delivery, []).append(warehouse.write(run, _DELIVERED, ids))
    return _publish_fact(warehouse, run, after, before, ledger)


def withdraw_delivery(warehouse: Warehouse, delivery: str) -> DataFrame:
    """The stored fact without the rows that only ``delivery`` brought; other rows keep their keys.

    A row that another delivery brought too stays, whichever came first.  Only folders that hold
    withdrawn rows are written anew.  A delivery that was never merged, or is withdrawn already,
    changes nothing, and neither does a withdrawal that fails.
    """
    before = warehouse.published()
    folders = before.get(NOTED, [])
    ledger = _ledger(warehouse, folders)
    fact = warehouse.read(NOTED)
    own = ledger["deliveries"].pop(delivery, None)
    if own is None:
        return fact.select(*CROP_PRODUCTION.columns)
    keys = warehouse.spark.read.schema("crop_production_id BIGINT")
    gone = keys.parquet(*own).distinct()
    others = [path for paths in ledger["deliveries"].values() for path in paths]
    if others:
        gone = gone.join(keys.parquet(*others), "crop_production_id", "left_anti")
    gone = materialize(gone, "withdrawn")

    # A run names its folder, so the last parts of a path tell folders apart in any file system.
    folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
    held = fact.select("crop_production_id", folder.alias("run")).join(gone, "crop_production_id", "left_semi")
    runs = {row.run for row in held.select("run").distinct().collect()}
    touched = [path for path in folders if path.split("/")[-2] in runs]
    after = [path for path in folders if path not in touched]
    with warehouse.running() as run:
        if touched:
            left = warehouse.spark.read.schema(fact.schema).parquet(*touched)
            left = left.join(gone, "crop_production_id", "left_anti")
            path = warehouse.write(run, NOTED, left, CROP_PRODUCTION.sort_by, (), CROP_PRODUCTION.distribute_by)
            after.append(path)
    return _publish_fact(warehouse, run, after, before, ledger)
