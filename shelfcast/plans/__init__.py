"""Ready-made jobs: one function ``(spark, base_dir) -> DataFrame`` per report.

``base_dir`` is the folder holding the raw feeds as Parquet
(``store_sales.parquet``, ``store_weather.parquet``, ``product_promos.parquet``,
``city_events.parquet``, ``event_rules.parquet``). Jobs that write tables put
them in a fresh folder under the session's shared folder
(``shelfcast.work.dir`` or ``spark.checkpoint.dir``).
"""
