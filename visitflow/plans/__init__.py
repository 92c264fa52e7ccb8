"""Query plans: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Plans compose sources and operators; nothing is collected to the driver.
"""
