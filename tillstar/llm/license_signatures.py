"""Licence detection signatures, loaded from ``license_signatures.txt``."""

import re
from enum import IntEnum
from importlib.resources import files
from typing import NamedTuple


class Evidence(IntEnum):
    """The strength of a licence match. When two matches overlap, the stronger takes precedence."""

    HINT = 2
    FAMILY = 3
    NAME = 4
    WORDING = 5


class Signature(NamedTuple):
    """A regular expression over lower-case words, applied to texts that contain ``keyword``.

    A space in ``pattern`` matches any word separator, so ``2 0`` matches "2.0". A space may be
    optional but must not be repeated. Matches start and end at word boundaries.
    """

    label: str
    evidence: Evidence
    keyword: str
    pattern: str

    def requires(self, literal: str) -> bool:
        """Check that each alternative requires ``literal`` outside groups and character classes."""
        stripped, n_replaced = re.sub(r"\\.|\[(?:\\.|[^]])*]", ".", self.pattern), 1
        while n_replaced:
            stripped, n_replaced = re.subn(r"\([^()]*\)", ".", stripped)
        return all(
            re.search(literal + "(?![?*{])", branch) for branch in stripped.split("|")
        )


def _read_signatures() -> tuple[Signature, ...]:
    lines = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    ]
    return tuple(
        Signature(
            label, Evidence[evidence.upper()], keyword, pattern.format_map(_SHORTHANDS)
        )
        for label, evidence, keyword, pattern in rows
    )


_SHORTHANDS = {
    "L": "licen[cs]e",
    "V": "(?:version |ver |v ?)?",
    "GPL": "general public licen[cs]e",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "LATER": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "CC": "creative commons (?:licen[cs]e )?attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}

SIGNATURES = _read_signatures()
