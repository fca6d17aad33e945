"""Build configuration: inputs, processing options and outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from knotwork.graph.pagerank import DEFAULT_TOLERANCE, validate_tolerance
from knotwork.operators.languages import DEFAULT_LANGUAGES, parse_languages
from knotwork.sinks.topics import NO_BROKERS, KafkaTopics

# Build outputs, in write order.
OUTPUTS = ("properties", "relationships", "items")


@dataclass(frozen=True, kw_only=True)
class BuildSettings:
    """Paths and options for a build.

    Each dump is a file, directory or glob, or a sequence of these. `input_base` and `output_base` are prepended
    verbatim, so they must include their trailing slash. Rejected lines are written to `rejected`, which defaults
    to a sibling of the last output directory. `languages` also accepts a comma-separated string.
    """

    page_dump: str | Sequence[str] | None = None
    entity_dump: str | Sequence[str] | None = None
    properties: str | None = None
    relationships: str | None = None
    items: str | None = None
    rejected: str | None = None
    input_base: str = ""
    output_base: str = ""
    tolerance: float = DEFAULT_TOLERANCE
    languages: str | Sequence[str] = DEFAULT_LANGUAGES
    topics: KafkaTopics = NO_BROKERS
    strict: bool = False

    def check(self, outputs: Sequence[str]) -> None:
        """Raise `ValueError` if these settings are incomplete or invalid for writing `outputs`."""
        if not outputs or set(outputs) - set(OUTPUTS):
            raise ValueError(
                f"outputs must be among {', '.join(OUTPUTS)}, not {list(outputs)}"
            )
        required_dumps = (
            ["page_dump", "entity_dump"] if "items" in outputs else ["entity_dump"]
        )
        if missing := [
            name for name in (*required_dumps, *outputs) if not getattr(self, name)
        ]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        folders = [self.folder(output) for output in (*outputs, "rejected")]
        if len(set(folders)) < len(folders):
            raise ValueError(f"each output needs a folder of its own, not {folders}")
        validate_tolerance(self.tolerance)

    def paths(self, dump: str) -> list[str]:
        """Return the full input paths for "page_dump" or "entity_dump"."""
        raw_paths = getattr(self, dump) or []
        return [
            self.input_base + path
            for path in ([raw_paths] if isinstance(raw_paths, str) else raw_paths)
        ]

    def folder(self, output: str) -> str:
        """Return the full output path for one of `OUTPUTS` or for "rejected"."""
        if output == "rejected" and not self.rejected:
            last_output = next(
                name for name in reversed(OUTPUTS) if getattr(self, name)
            )
            return f"{self.folder(last_output)}.rejected"
        return (self.output_base + getattr(self, output)).rstrip("/")

    def describe(self) -> dict:
        """Return the settings as a JSON-serialisable dict, used to check whether two runs are the same build."""
        inputs = {dump: self.paths(dump) for dump in ("page_dump", "entity_dump")}
        return (
            asdict(self) | inputs | {"languages": list(parse_languages(self.languages))}
        )
