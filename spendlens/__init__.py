"""spendlens: spend analytics for vendor-payment ledgers on Apache Spark.

The library turns raw payment sheets and a star-schema warehouse into
spend roll-ups, a wastage-risk index, Benford first-digit audits,
distribution statistics, a vendor-unit network with communities and
association rules between vendors.  Every operator is a function from
DataFrames to a DataFrame; nothing is collected to the driver except
single scalars such as a row count.

Packages:

* ``sources``   - reading payment sheets and warehouse tables, writing results.
* ``functions`` - column expressions: text cleaning, parsing, formatting,
  the normal distribution.
* ``operators`` - the analyses themselves, DataFrame in, DataFrame out.
* ``plans``     - named end-to-end jobs that read a folder of tables and
  return one result table each.
* ``streaming`` - continuous ingestion of uploaded sheets.
"""

__version__ = "0.1.0"
