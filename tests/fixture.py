"""A small hand-made set of raw inputs with hand-computed answers.

All rows are invented for the tests.  They cover the year boundary, a partly
and a wholly NULL year, another country, an exact repeat, rows differing only
in ``note``, a quoted delimiter, a NULL value, years missing from each yearly
dimension, an item of another area, a repeated flag definition, a doubled
quote, a repeated series point, a NULL point, an offset timestamp, a near-miss
series name and a record of another shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.plans.refresh import RawInputs, RefreshParams
from sheaf.schema import CROP_OBSERVATIONS, RAW_JSON_LINES, RAW_LINES

PARAMS = RefreshParams(
    country="United States",
    after_year=1960,
    area="United States of America",
    series_name="Agricultural Chemicals Production Index, Annual",
)

TEMPERATURE = """date,temp,uncertainty,country
1743-11-01,,,United States
1960-12-01,1.0,0.5,United States
1961-01-01,-2.0,0.25,United States
1961-07-01,20.0,0.5,United States
1962-01-01,,0.25,United States
1962-07-01,22.0,0.25,United States
1963-01-01,,,United States
1964-07-01,12.0,0.5,United States
1961-07-01,30.0,1.0,Mexico
1961-08-01,99.0,9.0,United States of America"""

FLAGS = '''flag,description
A,Reported
A,Reported
F,"Estimated, ""rough"""
M,Missing'''

US = (1, "United States of America")
CROP = [
    (*US, 10, "Maize", 1, "Production", 1961, 1961, "tonnes", 100.0, "A", None),
    (*US, 10, "Maize", 1, "Production", 1961, 1961, "tonnes", 100.0, "A", None),
    (*US, 10, "Maize", 1, "Production", 1962, 1962, "tonnes", 150.0, "A", None),
    (*US, 10, "Maize", 1, "Production", 1964, 1964, "tonnes", 120.0, "A", None),
    (*US, 10, "Maize", 1, "Production", 1965, 1965, "tonnes", 130.0, "A", None),
    (*US, 20, "Rice, paddy", 1, "Production", 1961, 1961, "tonnes", 50.0, "F", None),
    (*US, 20, "Rice, paddy", 1, "Production", 1962, 1962, "tonnes", 200.0, "F", None),
    (*US, 20, "Rice, paddy", 1, "Production", 1963, 1963, "tonnes", None, "M", None),
    (*US, 10, "Maize", 2, "Area harvested", 1961, 1961, "ha", 900.0, "A", None),
    (*US, 10, "Maize", 2, "Area harvested", 1961, 1961, "ha", 900.0, "A", "revised"),
    (2, "Mexico", 30, "Agave", 1, "Production", 1961, 1961, "tonnes", 70.0, "A", None),
]

SERIES = [
    '{"series_id":"S.A","name":"Agricultural Chemicals Production Index, Annual","units":"Index",'
    '"f":"A","copyright":"None","source":"fixture","geography":"USA","start":"1962","end":"1965",'
    '"last_historical_period":"1964","last_updated":"2020-06-09T12:30:00-04:00",'
    '"data":[["1965",120.0],["1964",110.0],["1963",null],["1962",100.0],["1962",100.0]]}',
    '{"series_id":"S.M","name":"Agricultural Chemicals Production Index, Monthly","units":"Index",'
    '"f":"M","data":[["196201",99.0]]}',
    '{"category_id":"1","name":"Category"}',
]


def lines(spark: SparkSession, text: str, file_name: str, line_sep: str = "\n") -> DataFrame:
    rows = [
        (file_name, i + 1, part.encode("utf-8") if isinstance(part, str) else part)
        for i, part in enumerate(text.split(line_sep))
    ]
    return spark.createDataFrame(rows, RAW_LINES)


def byte_lines(spark: SparkSession, raw: list[bytes], file_name: str = "f.csv") -> DataFrame:
    return spark.createDataFrame([(file_name, i + 1, b) for i, b in enumerate(raw)], RAW_LINES)


def raw_inputs(spark: SparkSession) -> RawInputs:
    return RawInputs(
        temperature_lines=lines(spark, TEMPERATURE, "temperature.csv"),
        flag_lines=lines(spark, FLAGS, "flags.csv"),
        crop_rows=spark.createDataFrame(CROP, CROP_OBSERVATIONS),
        series_lines=spark.createDataFrame(
            [("series.jsonl", i + 1, s) for i, s in enumerate(SERIES)], RAW_JSON_LINES
        ),
    )
