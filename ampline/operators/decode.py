"""Decoding jobs: a raw topic archive to typed rows, with rejects kept apart.

Each provider payload type is described by a :class:`PayloadSpec`. One
function, :func:`decode_payloads`, turns envelope rows into typed rows with a
``reject_reason`` column that is null for accepted records. Rejected rows keep
their position and raw bytes so that they can be written to a quarantine.

Rules shared by all payload types:

* bytes are read as UTF-8, invalid sequences become U+FFFD;
* the payload must be one JSON object; unknown fields and trailing text are
  ignored; field names are case-sensitive and may be unquoted or
  single-quoted; a repeated field's last value wins; numbers may be quoted;
* a missing or null id is null, a missing or null energy is 0.0;
* null, empty, malformed and non-object payloads are rejected, as is energy
  that is not a finite number; integer ids must be whole 32-bit numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.sources.archive import distinct_records


@dataclass(frozen=True)
class PayloadSpec:
    """Field layout of one JSON payload type."""

    text_fields: tuple[str, ...] = ()
    int32_fields: tuple[str, ...] = ()
    long_fields: tuple[str, ...] = ()
    energy_field: str = "kwh_charged"

    @property
    def fields(self) -> list[str]:
        return [*self.text_fields, *self.int32_fields, *self.long_fields, self.energy_field]


# CSP1 provider: string ids, energy in kWh.
CSP1_PAYLOAD = PayloadSpec(text_fields=("customer_id", "charging_station_id"), energy_field="kwh_charged")
# CSP2 provider: integer ids, energy in Wh.
CSP2_PAYLOAD = PayloadSpec(int32_fields=("customer_id", "charging_station_id"), energy_field="wh_charged")
# Canonical transactions topic: string ids, kWh, epoch-millisecond timestamp.
CANONICAL_PAYLOAD = PayloadSpec(
    text_fields=("customer_id", "charging_station_id"), long_fields=("timestamp",), energy_field="kwh_charged"
)


def decode_payloads(envelope: DataFrame, spec: PayloadSpec) -> DataFrame:
    """Decode envelope rows into typed payload fields plus ``reject_reason``.

    Output columns: ``topic, partition, offset, record_time, key, value``,
    then the spec's fields, then ``reject_reason``. Typed fields are null on
    rejected rows. Rows are not deduplicated here.
    """
    base = envelope.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        "key",
        "value",
        wire.utf8_text(F.col("value")).alias("_text"),
    )
    # Fast path: numbers read as numbers. Only payloads it flags are parsed
    # again with every field as text, which accepts quoted numbers and
    # classifies malformed input.
    typed_fields = [
        *[(name, "STRING") for name in spec.text_fields],
        *[(name, "DOUBLE") for name in spec.int32_fields],
        *[(name, "BIGINT") for name in spec.long_fields],
        (spec.energy_field, "DOUBLE"),
    ]
    typed = base.withColumn("_t", wire.parse_typed(F.col("_text"), typed_fields))
    t = F.col("_t")
    fast = t.isNotNull() & t["_corrupt_record"].isNull()
    parsed = typed.withColumn("_fast", fast).withColumn(
        "_p", F.when(~F.col("_fast"), wire.parse_object(F.col("_text"), spec.fields))
    )
    fast = F.col("_fast")
    p = F.col("_p")

    def field(name: str) -> Column:
        return F.when(fast, t[name]).otherwise(p[name])

    def present(name: str) -> Column:
        return F.when(fast, t[name].isNotNull()).otherwise(p[name].isNotNull())

    # Each raw field is converted once; validation and output share the result.
    candidates = parsed.select(
        "*",
        F.when(fast, wire.to_float(t[spec.energy_field])).otherwise(wire.as_float(p[spec.energy_field])).alias("_energy"),
        present(spec.energy_field).alias("_energy_present"),
        *[
            F.when(fast, t[name]).otherwise(wire.as_whole_double(p[name])).alias(f"_num_{name}")
            for name in spec.int32_fields
        ],
        *[F.when(fast, t[name]).otherwise(wire.as_long(p[name])).alias(f"_long_{name}") for name in spec.long_fields],
        *[present(name).alias(f"_present_{name}") for name in spec.int32_fields],
        *[wire.number_as_written(field(name), F.col("_text"), name).alias(f"_text_{name}") for name in spec.text_fields],
    )
    energy = F.col("_energy")

    def int_ok(name: str) -> Column:
        return wire.is_whole_int32(F.col(f"_num_{name}"))

    reasons: list[Column] = [wire.shape_reject_reason(F.col("value"), F.col("_text"), p, fast)]
    reasons.append(
        F.when(F.col("_energy_present") & (energy.isNull() | ~wire.is_finite(energy)), F.lit("non_finite_energy"))
    )
    if spec.int32_fields:
        bad_id = F.lit(False)
        for name in spec.int32_fields:
            bad_id = bad_id | (F.col(f"_present_{name}") & ~int_ok(name))
        reasons.append(F.when(bad_id, F.lit("bad_id")))
    reason = F.coalesce(*reasons)

    out: list[tuple[str, Column]] = []
    for name in spec.text_fields:
        out.append((name, F.col(f"_text_{name}")))
    for name in spec.int32_fields:
        out.append((name, F.when(int_ok(name), F.col(f"_num_{name}").cast("int"))))
    for name in spec.long_fields:
        out.append((name, F.col(f"_long_{name}")))
    out.append((spec.energy_field, F.when(~F.col("_energy_present"), F.lit(0.0).cast("float")).otherwise(energy)))

    # The reason gets its own projection, so every typed field tests the
    # computed value instead of repeating the validation.
    with_reason = candidates.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    # The decoded fields leave through a one-row generator. Filters on them
    # (accepted rows, non-null ids) then stay above this point instead of
    # being pushed below it, where they would repeat the JSON parse.
    decoded = F.struct(*[F.when(ok, expr).alias(name) for name, expr in out], F.col("_reason").alias("reject_reason"))
    return with_reason.select(
        "topic",
        "partition",
        "offset",
        "record_time",
        "key",
        "value",
        F.inline(F.array(decoded)),
    )


# Columns of the decoded feeds, as published by the decoding jobs.
CSP1_COLUMNS = [
    "partition",
    "offset",
    "record_time",
    "customer_id",
    "charging_station_id",
    "kwh_charged",
    "reject_reason",
]
CSP2_COLUMNS = [
    "partition",
    "offset",
    "record_time",
    "customer_id",
    "charging_station_id",
    "wh_charged",
    "reject_reason",
]
TRANSACTION_COLUMNS = [
    "partition",
    "offset",
    "key",
    "customer_id",
    "charging_station_id",
    "kwh_charged",
    "timestamp",
    "reject_reason",
]


def _decode_distinct(envelope: DataFrame, spec: PayloadSpec, columns: list[str], with_raw: bool) -> DataFrame:
    """Decode, keep the wanted columns, then collapse archive copies.

    Only the wanted columns (plus the record id and ``reject_reason``) take
    part in the collapse, so its shuffle carries what the job needs.
    Collapsing happens before any filter on decoded fields: the aggregation
    keeps the optimizer from pushing such a filter below the JSON parse.
    """
    decoded = decode_payloads(envelope, spec)
    if spec is CANONICAL_PAYLOAD:
        decoded = decoded.withColumn("key", wire.utf8_text(F.col("key")))
    keep: list[str] = []
    for c in ["topic", "partition", "offset", *columns, "reject_reason", *(["value"] if with_raw else [])]:
        if c not in keep:
            keep.append(c)
    return distinct_records(decoded.select(*keep))


def decode_csp1(
    envelope: DataFrame, with_raw: bool = False, extra: tuple[str, ...] = (), columns: list[str] | None = None
) -> DataFrame:
    """CSP1 archive to typed rows: ``topic`` plus :data:`CSP1_COLUMNS` (or ``columns``) and ``extra``, one row per record."""
    return _decode_distinct(envelope, CSP1_PAYLOAD, [*(columns or CSP1_COLUMNS), *extra], with_raw)


def decode_csp2(
    envelope: DataFrame, with_raw: bool = False, extra: tuple[str, ...] = (), columns: list[str] | None = None
) -> DataFrame:
    """CSP2 archive to typed rows: ``topic`` plus :data:`CSP2_COLUMNS` (or ``columns``) and ``extra``, one row per record."""
    return _decode_distinct(envelope, CSP2_PAYLOAD, [*(columns or CSP2_COLUMNS), *extra], with_raw)


def decode_transactions(
    envelope: DataFrame, with_raw: bool = False, extra: tuple[str, ...] = (), columns: list[str] | None = None
) -> DataFrame:
    """Canonical archive to typed rows with the record key as UTF-8 text in ``key``.

    Columns: ``topic`` plus :data:`TRANSACTION_COLUMNS` (or ``columns``) and
    any ``extra`` columns such as ``record_time``; one row per record.
    """
    return _decode_distinct(envelope, CANONICAL_PAYLOAD, [*(columns or TRANSACTION_COLUMNS), *extra], with_raw)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull())


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected records with position, record time, raw bytes and reason (decode with ``with_raw``)."""
    return rejected(decoded).select("topic", "partition", "offset", "record_time", "value", "reject_reason")


USAGE_COLUMNS = ["key", "customer_id", "charging_station_id", "kwh_charged", "timestamp", "record_time"]


def canonical_usage(envelope: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Accepted canonical records, one per record, with only the columns a report needs.

    Columns: ``topic, partition, offset`` plus ``columns`` (by default
    :data:`USAGE_COLUMNS`).
    """
    decoded = decode_transactions(envelope, columns=list(columns or USAGE_COLUMNS))
    return accepted(decoded).drop("reject_reason")
