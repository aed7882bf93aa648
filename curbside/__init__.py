"""curbside: Spark jobs that relate daily taxi demand to nearby shooting incidents.

The package turns raw green-taxi trip files, an incident export, a zone lookup and zone
polygons into cleaned fact tables, per-zone and per-day aggregates, and demand forecasts.
Every operator is a function from DataFrames to a DataFrame (or Column), so the whole flow
stays one lazy Spark plan that Catalyst can optimise end to end.

Sub-packages:

* ``sources``    reading and writing tables (Parquet, CSV, incremental month writes)
* ``functions``  Column-level helpers: calendar parts, business rules, map projection
* ``operators``  DataFrame-level operators: zones, encoding, aggregation, series, models
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so grouped pandas functions defined here run on
    executors whose Python path does not include the package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
