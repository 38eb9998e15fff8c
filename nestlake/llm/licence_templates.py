"""Reference texts for licence detection, labelled by SPDX identifier."""

from pathlib import Path
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    licence: str
    text: str


# Names commonly used to refer to each licence.
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
_STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)


def load_templates(directory: str | Path) -> list[LicenceTemplate]:
    """Load templates from the ``<licence>.txt`` and ``<licence>_<variant>.txt`` files in a local directory."""
    files = sorted(Path(directory).glob("*.txt"))
    return [
        LicenceTemplate(file.stem.partition("_")[0], file.read_text(encoding="utf-8"))
        for file in files
    ]


def load_standard_templates() -> list[LicenceTemplate]:
    """Load the bundled licence terms (without optional appendices), standard notices and one-sentence statements.

    The AGPL-3.0 terms are reconstructed from GPL-3.0. They are intended for matching and are not a verified copy.
    """
    aliases = (
        (licence, name) for licence, names in _LICENCE_NAMES.items() for name in names
    )
    return [
        *load_templates(Path(__file__).parent / "licence_texts"),
        *(
            LicenceTemplate(licence, f"{prefix} {name}.")
            for licence, name in aliases
            for prefix in _STATEMENT_PREFIXES
        ),
        *(
            LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
            for licence in _LICENCE_NAMES
        ),
        LicenceTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
