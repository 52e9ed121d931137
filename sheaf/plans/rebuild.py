"""Rebuilding the star schema from a new release of its sources while known rows keep their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheaf.operators.keys import with_kept_ids
from sheaf.plans.dimensions import chem_index_dim, temperature_dim
from sheaf.plans.fact import FACT_ORDER, fact_observations
from sheaf.plans.refresh import RefreshParams
from sheaf.schema import SPECS
from sheaf.tables.warehouse import Warehouse

#: What each table's rows are known by, and the order in which new ones are numbered.
KNOWN_BY = {
    "temperature": (["year"], ["year"]),
    "agri_chem_prod_index": (["year"], ["year", "value", "units", "last_historical_period", "last_updated"]),
    "crop_production": (["item_code", "element_code", "year", "value", "flag_code", "note"], FACT_ORDER),
}


def rebuild_keeping_ids(
    warehouse: Warehouse,
    crop: DataFrame,
    stage_temperature: DataFrame,
    stage_chemical: DataFrame,
    params: RefreshParams = RefreshParams(),
) -> DataFrame:
    """Replace both yearly dimensions and the fact with what the staged rows give; the stored fact.

    Beside each table lies ``<table>_ids`` with every id ever given.  A row that the sources lack leaves
    its table, and gets its id back if it returns.  All tables are published together; a rebuild
    that fails, or meets another one, changes nothing.
    """
    before = warehouse.published()
    published, unchanged = {}, {}
    with warehouse.running() as run:

        def keep(name: str, id_col: str, rows: DataFrame) -> DataFrame:
            key, order = KNOWN_BY[name]
            ids = f"{name}_ids"
            known = warehouse.read(ids) if ids in before else None
            numbered, given = with_kept_ids(rows, id_col, key, order, known)
            spec = SPECS[name]
            published[name] = warehouse.write_spec(run, spec, numbered.select(*spec.columns))
            unchanged[ids] = before.get(ids, [])
            published[ids] = [*unchanged[ids], warehouse.write(run, ids, given)]
            return warehouse.read_run(run, name)

        temperature = temperature_dim(stage_temperature, params.country, params.after_year)
        temperature = keep("temperature", "temperature_id", temperature.drop("temperature_id"))
        index = keep("agri_chem_prod_index", "production_id", chem_index_dim(stage_chemical).drop("production_id"))
        fact = keep("crop_production", "crop_production_id", fact_observations(crop, temperature, index, params.area))
    warehouse.publish(published, run_id=run, unchanged=unchanged)
    return fact
