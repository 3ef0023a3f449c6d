"""Incremental secret scanning over every version of every file, backed by a ledger of scan results.

File versions are content-addressed by their digest (``blob``). The ledger stores the findings of each rule
version for each blob. A run scans only the (blob, rule version) pairs missing from the ledger, so copied,
renamed or reverted files are not rescanned, and changing a rule triggers a rescan with only that rule.
Each run reads the entire ledger but shuffles little more than the entries for its own blobs.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bloom import build_key_filter, bloom_inner_join
from touchline.llm.corpus import settle, sanitized_text
from touchline.llm.salting import join_salted
from touchline.sources.store import TableStore

LEDGER_TABLE = "secret_ledger"
_LEDGER_SCHEMA = "blob binary, rules array<string>, found array<struct<rule string, start long, end long>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretRule(NamedTuple):
    """A regex rule that detects one ``kind`` of secret.

    Reports the leftmost non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    Character classes and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Adds PEM private key headers, JSON Web Tokens, and credentials embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


def scan_versions(
    versions_df: DataFrame,
    store: TableStore,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger in ``store`` and return the ``keys``, ``blob`` and ``findings`` of every input row.

    ``keys`` identify the location of a ``text``, such as a path and a commit. Findings span the full match, as
    (``kind``, ``start``, ``end``) in code points with an exclusive end, sorted by start and then by rule.
    Null text is treated as empty. Null and duplicate keys are allowed, and each row gets its own findings.
    Long texts are scanned in full. Other columns are ignored. The ledger stores only offsets, never secret values.
    """
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    hashed_df = versions_df.select(
        F.struct(*keys).alias("keys"), blob.alias("blob"), sanitized_text()
    )
    index_df = settle(hashed_df.drop("text"))
    blobs_df = _distinct_blobs(index_df, store, rules)
    is_first_run = not store.has(LEDGER_TABLE)
    if is_first_run or not blobs_df.filter(F.size("rules") > 0).isEmpty():
        pending_df = _select_texts_to_scan(hashed_df, blobs_df, rules)
        entries_df = pending_df.mapInArrow(
            partial(_scan, rules=tuple(rules)), _LEDGER_SCHEMA
        ).dropDuplicates(["blob"])
        with store.commit() as commit:
            commit.append(LEDGER_TABLE, entries_df)

    hits = store.read(LEDGER_TABLE).filter(F.size("found") > 0)
    hits = (
        hits
        if is_first_run
        else bloom_inner_join(hits, blobs_df.select("blob"), "blob")
    ).groupBy("blob")
    findings_df = hits.agg(
        _current_findings(F.flatten(F.collect_list("found")), rules).alias("findings")
    )
    blob_findings_df = blobs_df.select("blob", "copies").join(
        findings_df, "blob", "left"
    )
    summary_df = settle(
        blob_findings_df.filter((F.col("copies") > 1) | F.col("findings").isNotNull())
    )
    return join_salted(
        index_df, summary_df, "blob", size="copies", spread_by=["keys"], how="left"
    ).select(
        "keys.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _location_hash() -> Column:
    return F.xxhash64("keys", "blob")


def _distinct_blobs(
    index_df: DataFrame, store: TableStore, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's row count (``copies``), one location to read it from (``place``) and its pending ``rules``."""
    blobs_df = index_df.groupBy("blob").agg(
        F.count("*").alias("copies"), F.min(_location_hash()).alias("place")
    )
    pending = F.lit([rule.version for rule in rules])
    if store.has(LEDGER_TABLE):
        blobs_df = settle(blobs_df)
        entries_df = build_key_filter(blobs_df, "blob").split(store.read(LEDGER_TABLE))[
            0
        ]
        scanned_df = entries_df.groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen")
        )
        blobs_df = blobs_df.join(scanned_df, "blob", "left")
        pending = F.array_except(pending, F.coalesce("seen", F.array()))
    return settle(blobs_df.select("blob", "copies", "place", pending.alias("rules")))


def _select_texts_to_scan(
    hashed_df: DataFrame, blobs_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the ``blob``, ``text`` and pending ``rules`` of each blob to scan, shuffling as few texts as possible.

    Incremental runs fetch the few pending texts with a join. On an initial run most blobs are new and unique, so
    they are scanned without a shuffle and only duplicated or previously scanned blobs go through the join.
    """
    duplicate_or_scanned_df = blobs_df.filter(
        (F.col("copies") > 1) | (F.size("rules") < len(rules))
    )
    if 2 * duplicate_or_scanned_df.count() >= blobs_df.count():
        return _fetch_pending_texts(hashed_df, blobs_df)
    bloom_filter = build_key_filter(duplicate_or_scanned_df, "blob")
    candidates_df, new_df = bloom_filter.split(hashed_df)
    fetched_df = _fetch_pending_texts(
        candidates_df, settle(bloom_filter.split(blobs_df)[0])
    )
    return new_df.select(
        "blob", "text", F.lit([rule.version for rule in rules]).alias("rules")
    ).unionByName(fetched_df)


def _fetch_pending_texts(hashed_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    # Join on the location hash rather than the blob so that copies of one blob are not shuffled to the same task.
    texts_df = hashed_df.select(
        _location_hash().alias("place"), F.col("blob").alias("content"), "text"
    )
    fetched_df = bloom_inner_join(
        texts_df, blobs_df.filter(F.size("rules") > 0), "place"
    )
    return fetched_df.filter(F.col("content") == F.col("blob")).select(
        "blob", "text", "rules"
    )


def _current_findings(hits: Column, rules: Sequence[SecretRule]) -> Column:
    """Sort the findings of the current ``rules`` and label them by kind, dropping those from retired rules."""
    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    ranked = F.transform(
        hits,
        lambda hit: F.struct(
            hit.start,
            F.array_position(versions, hit.rule).cast("int").alias("rank"),
            hit.end,
        ),
    )
    current = F.sort_array(F.filter(ranked, lambda hit: hit.rank > 0))
    return F.transform(
        current,
        lambda hit: F.struct(
            F.element_at(kinds, hit.rank).alias("kind"), hit.start, hit.end
        ),
    )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    compiled_rules = {
        rule.version: (rule, re.compile(rule.pattern, re.ASCII)) for rule in rules
    }

    def find_matches(text: str, versions: list[str]) -> Iterator[tuple[str, int, int]]:
        for version in versions:
            rule, pattern = compiled_rules[version]
            for match in pattern.finditer(text):
                if len(match[rule.group] or "") >= rule.min_length:
                    yield version, *match.span()

    for batch in batches:
        hits = [
            list(find_matches(text.as_py() or "", pending.as_py()))
            for text, pending in zip(batch["text"], batch["rules"])
        ]
        yield batch.select(["blob", "rules"]).append_column(
            "found", pa.array(hits, _FINDINGS_TYPE)
        )
