"""Trip validation rules as named boolean Columns.

A rule is TRUE when the row passes. Every rule treats NULL and NaN in a tested value as a
failure, so ``filter(all_rules)`` keeps exactly the rows for which every rule holds and a
report can count each rule's failures on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.config import AS_CODED, CORRECTED, TripRules


def _present(c: Column) -> Column:
    """Value is neither NULL nor NaN (NaN only arises in floating columns)."""
    return c.isNotNull() & ~F.isnan(c)


def rule_in_set(c: Column, values: tuple) -> Column:
    return F.coalesce(_present(c) & c.isin(list(values)), F.lit(False))


def rule_in_range(c: Column, lo: float, hi: float) -> Column:
    return F.coalesce(_present(c) & c.between(lo, hi), F.lit(False))


def rule_lower_bound(c: Column, lo: float, strict: bool = False) -> Column:
    test = c > lo if strict else c >= lo
    return F.coalesce(_present(c) & test, F.lit(False))


def rule_duration(seconds: Column) -> Column:
    return F.coalesce(seconds >= 0, F.lit(False))


def rule_time_surcharge(extra: Column, ts: Column, rules: TripRules, profile: str = CORRECTED) -> Column:
    """``extra`` must fit the pickup time; any other amount, including 0, fails.

    corrected: 1 overnight in [20:00, 06:00), or 0.5 Monday to Friday in [16:00, 20:00).
    as_coded: only 0.5 Monday to Friday in hours 16 to 20 inclusive (the legacy overnight test
    could never hold, so no overnight trip passes).
    """
    hour = F.hour(ts)
    weekday = F.dayofweek(ts).between(2, 6)
    rush_lo, rush_hi = rules.rush_hours
    rush_amount = _present(extra) & (extra == rules.rush_extra)
    if profile == AS_CODED:
        test = rush_amount & weekday & hour.between(rush_lo, rush_hi)
    else:
        night_lo, night_hi = rules.overnight_hours
        overnight = (hour >= night_lo) | (hour < night_hi) if night_lo > night_hi else hour.between(night_lo, night_hi - 1)
        test = (_present(extra) & (extra == rules.overnight_extra) & overnight) | (
            rush_amount & weekday & (hour >= rush_lo) & (hour < rush_hi)
        )
    return F.coalesce(test, F.lit(False))


def rule_tip_payment(tip: Column, payment: Column, card: int = 1) -> Column:
    """The tip is 0, or positive and paid by card."""
    ok = _present(tip) & ((tip == 0) | ((tip > 0) & (payment == card)))
    return F.coalesce(ok, F.lit(False))


def rule_fixed_amount(c: Column, value: float) -> Column:
    return F.coalesce(_present(c) & (c == value), F.lit(False))


def rule_hail_surcharge(amount: Column, trip_type: Column, hail: float = 0.3) -> Column:
    """Surcharge equals ``hail`` on street-hail trips (type 1) and 0 on dispatch trips (type 2)."""
    ok = _present(amount) & (
        ((trip_type == 1) & (amount == hail)) | ((trip_type == 2) & (amount == 0))
    )
    return F.coalesce(ok, F.lit(False))


def trip_rules(rules: TripRules, profile: str = CORRECTED) -> dict[str, Column]:
    """All trip rules by name, over the standardized trip columns plus zone flags.

    The zone rules read ``pickup_zone_ok`` and ``dropoff_zone_ok``, which
    :func:`curbside.operators.zones.attach_zone_flags` adds.
    """
    c = F.col
    r: dict[str, Column] = {}
    if profile == CORRECTED:
        lo, hi = rules.study_years
        r["year"] = F.coalesce(F.year(c("pickup_datetime")).between(lo, hi), F.lit(False))
    r["vendor"] = rule_in_set(c("vendorid"), rules.vendors)
    r["trip_type"] = rule_in_set(c("trip_type"), rules.trip_types)
    r["ratecode"] = rule_in_range(c("ratecodeid"), *rules.ratecode_range)
    r["payment_type"] = rule_in_range(c("payment_type"), *rules.payment_range)
    r["distance"] = rule_lower_bound(c("trip_distance"), rules.min_distance)
    r["fare"] = rule_lower_bound(c("fare_amount"), 0)
    r["tolls"] = rule_lower_bound(c("tolls_amount"), 0)
    r["passengers"] = rule_lower_bound(c("passenger_count"), 0, strict=True)
    r["duration"] = rule_duration(c("trip_time_seconds"))
    r["extra"] = rule_time_surcharge(c("extra"), c("pickup_datetime"), rules, profile)
    r["tip"] = rule_tip_payment(c("tip_amount"), c("payment_type"), rules.card_payment)
    r["mta_tax"] = rule_fixed_amount(c("mta_tax"), rules.mta_tax)
    r["improvement_surcharge"] = rule_hail_surcharge(c("improvement_surcharge"), c("trip_type"), rules.hail_surcharge)
    r["pickup_zone"] = F.coalesce(c("pickup_zone_ok"), F.lit(False))
    r["dropoff_zone"] = F.coalesce(c("dropoff_zone_ok"), F.lit(False))
    r["present"] = F.coalesce(
        c("vendorid").isNotNull()
        & c("pickup_datetime").isNotNull()
        & c("dropoff_datetime").isNotNull()
        & c("tip_amount").isNotNull(),
        F.lit(False),
    )
    return r


def all_of(columns: list[Column]) -> Column:
    out = F.lit(True)
    for col in columns:
        out = out & col
    return out
