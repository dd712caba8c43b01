"""How relations between vendors and units develop over time.

Everything here starts from the distinct days on which a unit paid a vendor, so
windows hold at most one row a calendar day, however many payments there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_days(ledger: DataFrame) -> DataFrame:
    return ledger.select("vendor_clean", "unit", "day").distinct()


def payment_gaps(ledger: DataFrame) -> DataFrame:
    """The longest time between neighbouring payment days of each vendor and unit; the earliest of equally long ones."""
    pair = ["vendor_clean", "unit"]
    before = F.lag("day").over(Window.partitionBy(*pair).orderBy("day"))
    gap = F.struct(F.date_diff("day", "before").alias("days"), (-F.unix_date("day")).alias("early"),
                   F.col("before").alias("start"), F.col("day").alias("end"))
    longest = F.max(F.when(F.col("before").isNotNull(), gap)).alias("gap")
    return payment_days(ledger).withColumn("before", before).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("payment_days"), longest
    ).select(*pair, "payment_days", F.col("gap.days").alias("gap_days"), F.col("gap.start").alias("gap_start"),
             F.col("gap.end").alias("gap_end"))


def active_suppliers(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Days on which a unit's number of active vendors changes, and the number from then on.

    A vendor is active from each payment for ``days`` days.  It joins where it was not
    active the day before and leaves after its last active day; joins and leaves are
    summed up along the unit's days, so vendors are never paired.
    """
    one = Window.partitionBy("unit", "vendor_clean").orderBy("day")
    steps = payment_days(ledger).withColumns({"before": F.lag("day").over(one), "after": F.lead("day").over(one)})

    def far(later, earlier):
        return F.coalesce(F.date_diff(later, earlier) > days, F.lit(True))

    joins = steps.where(far("day", "before")).select("unit", "day", F.lit(1).alias("change"))
    leaves = steps.where(far("after", "day")).select("unit", F.date_add("day", days).alias("day"), F.lit(-1).alias("change"))
    changes = joins.unionByName(leaves).groupBy("unit", "day").agg(F.sum("change").alias("change")).where("change != 0")
    along = Window.partitionBy("unit").orderBy("day")
    return changes.select("unit", "day", F.sum("change").over(along).alias("active"))
