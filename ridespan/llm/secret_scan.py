"""Incremental secret scanning backed by a scan ledger, using only Spark SQL functions.

Each document version is a blob identified by the SHA-256 of its text. The ledger records which
rule versions have been applied to each blob and their findings. A scan processes only the missing
(blob, rule version) pairs, then joins the findings back to every row with that blob. The ledger
stores match offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from ridespan.llm.documents import Carried, KeepColumns, text_or_empty
from ridespan.operators import joins
from ridespan.session import stage_to_parquet
from ridespan.sources.buckets import BucketedTable

_LEDGER_SCHEMA = (
    "blob_id binary, scanned array<string>, "
    "findings array<struct<version string, start bigint, end bigint>>, scan_number int"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of all the rule's fields, so any change produces a new version."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\w+/=]++-----END [A-Z ]+-+)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[opsur]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _relative_match_offsets(rule: SecretRule) -> Column:
    """Return each match's length and its end offset relative to the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_relative_offset(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    should_extract = array_contains("scanned", rule.version) & text.rlike(rule.pattern)
    return when(should_extract, transform(parts, to_relative_offset)).otherwise(array())


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows by applying the versions in ``scanned`` to each distinct blob's text."""
    offsets = posexplode_outer(concat(*map(_relative_match_offsets, rules))).alias(
        "position", "step"
    )
    matches = blobs.select("blob_id", "scanned", offsets).select("*", "step.*")
    match_window = Window.partitionBy("blob_id", "version").orderBy("position")
    with_end = matches.withColumn("end", F.sum("advance").over(match_window))
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    findings = collect_list(when(col("counts"), finding)).alias("findings")
    return with_end.groupBy("blob_id", "scanned").agg(findings)


class SecretLedger:
    """Persistent scan history, stored at a path that must be accessible to all executors.

    Updates are atomic, so an interrupted scan is safe to rerun. Entries are bucketed by blob ID,
    and a scan reads only the buckets that its input blobs map to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule")
        self.entries = BucketedTable(
            spark, path, _LEDGER_SCHEMA, ["blob_id", "scanned"], "blob_id"
        )
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def update(self, docs: DataFrame) -> DataFrame:
        """Scan new (blob, rule version) pairs and return the inserted ledger rows.

        Each row has ``blob_id``, the ``scanned`` versions, their ``findings`` and ``scan_number``.
        """
        scan_number = self.entries.n_changes()
        new_entries = _scan(self._unseen(docs), self._rules)
        self.entries.insert(new_entries.withColumn("scan_number", lit(scan_number)))
        return self.entries.read().filter(col("scan_number") == scan_number)

    def scan(self, docs: DataFrame, keep: KeepColumns = None) -> DataFrame:
        """Update the ledger and add ``blob_id`` and ``findings`` to every row.

        Results depend only on a row's text, not on its version or path. Each finding has a ``kind``
        and the ``start`` and exclusive ``end`` of the full match in code points. Findings are
        sorted by start, then by rule order. Null text is treated as empty and has no findings.
        Long texts are not truncated, and duplicate texts are scanned only once.
        """
        self.update(docs)
        passthrough = Carried(docs, keep)
        rows = passthrough.docs.select(
            *passthrough.columns, _blob_id().alias("blob_id")
        )
        with_findings = joins.join_lookup(
            rows, self._findings(rows), ["blob_id"]
        ).withColumns(
            {
                "blob_id": lower(F.hex("blob_id")),
                "findings": coalesce("findings", array()),
            }
        )
        return passthrough.result(with_findings, ["blob_id", "findings"])

    def _unseen(self, docs: DataFrame) -> DataFrame:
        blobs = docs.select(_blob_id().alias("blob_id"), text_or_empty().alias("text"))
        if not self.entries.n_changes():
            return blobs.dropDuplicates(["blob_id"]).withColumn(
                "scanned", self._versions
            )
        entries = self.entries.read(around=blobs).groupBy("blob_id")
        seen = entries.agg(flatten(collect_list("scanned")).alias("seen"))
        missing = array_except(self._versions, coalesce("seen", array()))
        pending = blobs.select("blob_id").distinct().join(seen, "blob_id", "left")
        pending = stage_to_parquet(
            pending.select("blob_id", missing.alias("scanned")).filter(
                size("scanned") > 0
            )
        )
        if joins.table_bytes(pending) <= joins.MAX_BROADCAST_BYTES:
            # Common case: broadcast the pending IDs so only the few new texts are shuffled.
            return blobs.join(broadcast(pending), "blob_id").dropDuplicates(["blob_id"])
        return blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Return the current rules' findings per blob in the buckets that ``blobs`` map to.

        Blobs without findings are omitted.
        """
        findings = self.entries.read(around=blobs).select("blob_id", inline("findings"))
        rule_index = array_position(self._versions, col("version")).cast("int")
        current = findings.withColumn("rule", rule_index).filter(col("rule") > 0)
        ordered = array_sort(collect_set(struct("start", "rule", "end")))
        kinds = lit([rule.kind for rule in self._rules])

        def add_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding["rule"]).alias("kind")
            return struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        return current.groupBy("blob_id").agg(
            transform(ordered, add_kind).alias("findings")
        )
