"""Schema, matching thresholds and helpers for repeated passage detection."""

from collections.abc import Iterable
from dataclasses import dataclass

from simledger.llm.compact_windows import Match

PASSAGE_SCHEMA = """struct<
    start:int, end:int, source_id:long, source_start:int, source_end:int, similarity:double>"""


@dataclass(frozen=True)
class PassageRule:
    """Thresholds that define a repeated passage, and the MinHash settings used to find one."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.75
    n_hashes: int = 8
    min_shared_hashes: int = 4

    def __post_init__(self):
        if (
            not 0 < self.width < 2**16
            or not 0 < self.min_shared_hashes <= self.n_hashes
        ):
            raise ValueError(f"no passage can meet {self}")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Number of shingles that a source must share with a minimum-length passage."""
        return max(int(self.width * self.min_similarity), 1)

    @property
    def overhang(self) -> int:
        """Number of words that a shingle extends past its first word."""
        return self.shingle_words - 1

    def passage(
        self, match: Match, start: int, source_id: int, source_start: int
    ) -> dict:
        """Build a ``PASSAGE_SCHEMA`` record from a match relative to the given word offsets."""
        return {
            "start": start + match.start,
            "end": start + match.end + self.overhang,
            "source_id": source_id,
            "source_start": source_start + match.source_start,
            "source_end": source_start + match.source_end + self.overhang,
            "similarity": match.similarity,
        }


def drop_nested_passages(passages: Iterable[dict]) -> list[dict]:
    """Return passages not contained in another, sorted by start. Ties keep the lowest source id."""
    outermost = []
    for passage in sorted(passages, key=lambda p: (p["start"], -p["end"], *p.values())):
        if not outermost or passage["end"] > outermost[-1]["end"]:
            outermost.append(passage)
    return outermost
