"""Jobs: ``job(spark, data_dir) -> DataFrame`` over the Parquet tables of a data folder."""
