"""Funnel measures of one event, under the strict or the threshold definition.

Strict (the default, used by every dimension report):
  raw request     requestmode 1 and processnode in (1, 2, 3)
  valid request   requestmode 1 and processnode in (2, 3)
  ad request      requestmode 1 and processnode 3
  bid             iseffective, isbilling and isbid all 1
  win             a bid with iswin 1 and adorderid not 0
  impression      requestmode 2 and iseffective 1
  click           requestmode 3 and iseffective 1
  spend, cost     winprice and adpayment of a win, in thousandths

Threshold (the SQL region report): processnode >= 1, 2, 3 for the requests;
a win needs iseffective, isbilling and iswin 1 and adorderid not 0, without
isbid; spend and cost are taken over iseffective, isbilling and iswin 1 rows
with any adorderid.

A null never passes a test: each measure is 1 or 0 (a price or 0.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks",
]
MONEY_MEASURES = ["spend", "cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES
RATES = ["win_rate", "ctr"]


def _is(c: str, v: int) -> Column:
    return F.col(c) == v


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _price(cond: Column, c: str) -> Column:
    return F.when(cond, F.col(c)).otherwise(F.lit(0.0))


def conditions(definition: str = "strict") -> dict[str, Column]:
    """Boolean condition of each count measure (null means 'does not pass')."""
    request = _is("requestmode", 1)
    billable = _is("iseffective", 1) & _is("isbilling", 1)
    if definition == "strict":
        bid = billable & _is("isbid", 1)
        win = bid & _is("iswin", 1) & (F.col("adorderid") != 0)
        return {
            "raw_requests": request & F.col("processnode").isin(1, 2, 3),
            "valid_requests": request & F.col("processnode").isin(2, 3),
            "ad_requests": request & _is("processnode", 3),
            "bids": bid,
            "wins": win,
            "impressions": _is("requestmode", 2) & _is("iseffective", 1),
            "clicks": _is("requestmode", 3) & _is("iseffective", 1),
            "money": win,
        }
    if definition == "threshold":
        won = billable & _is("iswin", 1)
        return {
            "raw_requests": request & (F.col("processnode") >= 1),
            "valid_requests": request & (F.col("processnode") >= 2),
            "ad_requests": request & (F.col("processnode") >= 3),
            "bids": billable & _is("isbid", 1),
            "wins": won & (F.col("adorderid") != 0),
            "impressions": _is("requestmode", 2) & _is("iseffective", 1),
            "clicks": _is("requestmode", 3) & _is("iseffective", 1),
            "money": won,
        }
    raise ValueError(f"unknown KPI definition: {definition!r}")


def event_measure_columns(definition: str = "strict") -> list[Column]:
    """Per-event measures: seven 0/1 int flags and spend and cost in currency units.

    Names are singular (raw_request, bid, ...), one value per event.
    """
    cond = conditions(definition)
    singular = {
        "raw_requests": "raw_request", "valid_requests": "valid_request",
        "ad_requests": "ad_request", "bids": "bid", "wins": "win",
        "impressions": "impression", "clicks": "click",
    }
    cols = [_flag(cond[m]).alias(singular[m]) for m in COUNT_MEASURES]
    cols.append((_price(cond["money"], "winprice") / 1000).alias("spend"))
    cols.append((_price(cond["money"], "adpayment") / 1000).alias("cost"))
    return cols


def measure_aggregates(definition: str = "strict", divide: bool = True) -> list[Column]:
    """Aggregate expressions of the nine measures over a group.

    Counts are bigint.  Prices are summed first and divided once, so the result
    does not depend on the order rows arrive in.  With ``divide=False`` spend
    and cost stay in thousandths, for partial sums that are added up later.
    """
    cond = conditions(definition)
    scale = 1000 if divide else 1
    aggs = [F.count_if(F.coalesce(cond[m], F.lit(False))).alias(m) for m in COUNT_MEASURES]
    aggs.append((F.sum(_price(cond["money"], "winprice")) / scale).alias("spend"))
    aggs.append((F.sum(_price(cond["money"], "adpayment")) / scale).alias("cost"))
    return aggs


def combine_partials() -> list[Column]:
    """Aggregates that add up partial measures (spend and cost in thousandths)."""
    aggs = [F.sum(m).cast("bigint").alias(m) for m in COUNT_MEASURES]
    aggs += [(F.sum(m) / 1000).alias(m) for m in MONEY_MEASURES]
    return aggs


def ratio(num: str, den: str) -> Column:
    """num / den as a double, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))


def rate_columns() -> list[Column]:
    """win_rate = wins / bids and ctr = clicks / impressions, 0.0 on a zero divisor."""
    return [ratio("wins", "bids").alias("win_rate"), ratio("clicks", "impressions").alias("ctr")]
