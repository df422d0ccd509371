"""URL allowlist and blocklist filtering by host and path, using only Spark SQL functions.

Each URL is expanded into a few candidate rule keys: a host suffix paired with a path prefix. A
blocked Bloom filter, at two bytes per rule, rejects nearly all candidates. An exact hash join with
the rules removes the false positives, and the longest matching rule takes precedence.

The host follows the first '://' up to '/', '?' or '#', with ASCII letters lowercased, and the path
runs from there to '?' or '#'. A null URL, or one without '://', has an empty host and matches no
rule. Every row gets a verdict, including duplicates and rows without an id.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.primitives.lookup import fits_broadcast, lookup_join
from simledger.primitives.rows import all_of
from simledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
BITS_PER_RULE = 16

# Each Bloom filter block is four 64-bit words, and a key sets two bits per word.
_WORD_COLUMNS = [f"word{i}" for i in range(4)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_RULE_KEY = ["rule_host", "rule_path"]


def extract_host(url: Column | str) -> Column:
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlFilter:
    """Classify URLs by ``rules`` (``host``, ``path``, ``verdict``), falling back to ``default``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties in
    rule length go to the longer host, and a rule listed with both verdicts blocks. A null path is
    treated as empty. Rules with no host, or a verdict other than 'allow' or 'block', are ignored.
    """

    def __init__(
        self,
        rules: DataFrame,
        default: str = ALLOW,
        bits_per_rule: float = BITS_PER_RULE,
    ):
        self._default = default
        self._rules = materialize(
            rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
            .select(_ascii_lower("host"), F.coalesce("path", F.lit("")), "verdict")
            .toDF(*_RULE_KEY, "verdict")
            .groupBy(*_RULE_KEY)
            .agg(F.max("verdict").alias("verdict"))
        )
        # Safe to collect: the longest rule's length bounds the distinct depths and lengths.
        n_rules, self._host_depths, self._path_lengths = self._rules.agg(
            F.count("*"),
            F.collect_set(_host_depth("rule_host")),
            F.collect_set(F.length("rule_path")),
        ).first()
        self._n_blocks = max(1, math.ceil(n_rules * bits_per_rule / _BLOCK_BITS))
        self._blocks = materialize(
            self._rules.groupBy(self._block().alias("block")).agg(
                *(
                    F.bit_or(mask).alias(word)
                    for word, mask in zip(_WORD_COLUMNS, _bloom_masks())
                )
            )
        )

    def judge(
        self, pages: DataFrame, columns: Sequence[Column | str] = ("page_id",)
    ) -> DataFrame:
        """Return each row's ``columns`` with its ``host``, ``path``, ``rule`` and ``verdict``."""
        parsed = pages.select(
            F.struct(*columns).alias("kept"),
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
        rules = (
            self._rules
            if fits_broadcast(self._rules)
            else self._rules.hint("shuffle_hash")
        )
        rule = F.concat(*_RULE_KEY).alias("rule")
        longest_match = F.max(
            F.struct(F.length(rule), F.length("rule_host"), rule, "verdict")
        )
        best_matches = materialize(
            lookup_join(
                self.possible_hits(parsed.select("host", "path")), rules, _RULE_KEY
            )
            .groupBy("host", "path")
            .agg(longest_match.alias("winner"))
        )
        verdict = F.coalesce("winner.verdict", F.lit(self._default)).alias("verdict")
        joined = lookup_join(parsed, best_matches, ["host", "path"], "left")
        return joined.select("kept.*", "host", "path", "winner.rule", verdict)

    def allowed(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose ``url`` is allowed."""
        classified = self.judge(pages, [F.struct("*").alias("row")])
        return classified.filter(F.col("verdict") == ALLOW).select("row.*")

    def possible_hits(self, parsed_urls: DataFrame) -> DataFrame:
        """Return the candidate rule keys that pass the Bloom filter, per ``host`` and ``path``."""
        depths = F.explode(F.lit(self._host_depths).cast("array<int>"))
        lengths = F.explode(F.lit(self._path_lengths).cast("array<int>"))
        candidates = (
            parsed_urls.withColumn("depth", depths)
            .filter(F.col("depth") <= _host_depth("host"))
            .withColumn("length", lengths)
            .filter(F.col("length") <= F.length("path"))
            .selectExpr(
                "host",
                "path",
                "substring_index(host, '.', -depth) as rule_host",
                "left(path, length) as rule_path",
            )
        )
        all_bits_set = all_of(
            F.col(w).bitwiseAND(mask) == mask
            for w, mask in zip(_WORD_COLUMNS, _bloom_masks())
        )
        probes = candidates.withColumn("block", self._block())
        return lookup_join(
            probes, self._blocks, ["block"], "semi", where=all_bits_set
        ).drop("block")

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(*_RULE_KEY), F.lit(self._n_blocks))


def _bloom_masks() -> list[Column]:
    """Return a rule key's bit mask for each word of its Bloom filter block."""
    key_hash = F.xxhash64(F.lit(1), *_RULE_KEY)

    def bit_mask(index: int) -> Column:
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return [
        bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i in range(len(_WORD_COLUMNS))
    ]


def _host_depth(host: str) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
