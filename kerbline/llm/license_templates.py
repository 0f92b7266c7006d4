"""Templates for common license notices. Braces mark the key phrases required for a match."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for the license `label`. Text without braces is a single key phrase.

    If `text` is the title of a full license text, `closing` holds that license's final words,
    expected about `n_words` words later.
    """

    label: str
    text: str
    closing: str = ""
    n_words: int = 0


# Short phrases that identify a license on their own.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

_FREE_SOFTWARE_CLAUSE = (
    "you can redistribute it and/or modify it under the terms of the"
)
_BSD_GRANT = (
    "{Redistribution and use in source and binary forms}, with or without modification, are"
    " permitted provided that the following conditions are met"
)

_GFDL_END = "to permit their use in free software"
_GNU_END = "That's all there is to it"
# Full texts of public licenses, as (label, title, closing phrase, approximate word count).
_FULL_TEXT_LICENSES = (
    (
        "apache-2",
        "Apache License Version 2.0, January 2004",
        "limitations under the License",
        1600,
    ),
    ("cc0", "Creative Commons Legal Code CC0 1.0", "this CC0 or use of the Work", 1100),
    ("gfdl-1.2", "GNU Free Documentation License Version 1.2", _GFDL_END, 3300),
    ("gfdl-1.3", "GNU Free Documentation License Version 1.3", _GFDL_END, 3700),
    ("gpl-1", "GNU General Public License Version 1, February 1989", _GNU_END, 2100),
    (
        "gpl-2",
        "GNU General Public License Version 2, June 1991",
        "instead of this License",
        3000,
    ),
    (
        "gpl-3",
        "GNU General Public License Version 3, 29 June 2007",
        "why-not-lgpl.html",
        5700,
    ),
    ("lgpl-2", "GNU Library General Public License Version 2", _GNU_END, 4200),
    ("lgpl-2.1", "GNU Lesser General Public License Version 2.1", _GNU_END, 4400),
    (
        "lgpl-3",
        "GNU Lesser General Public License Version 3",
        "that version for the Library",
        1200,
    ),
    (
        "mpl-1.1",
        "Mozilla Public License Version 1.1",
        "Source Code for Your Modifications",
        3800,
    ),
    (
        "mpl-2",
        "Mozilla Public License Version 2.0",
        "defined by the Mozilla Public License",
        2400,
    ),
)
# Maps SPDX identifiers to license labels.
_SPDX_LABELS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "BSL-1.0": "boost-1",
    "CC-BY-4.0": "cc-by",
    "CC0": "cc0",
    "EPL-2.0": "epl-2",
    "GFDL-1.3": "gfdl-1.3",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.0": "lgpl-2",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-1.1": "mpl-1.1",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# Standard notices, opening grant clauses, SPDX identifiers and titles of public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate("bsd", _BSD_GRANT),
    LicenseTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by", "{Creative Commons Attribution 4.0} International License"
    ),
    LicenseTemplate(
        "cc-by-nc",
        "{Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    LicenseTemplate("cc-by-nd", "licensed under {CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA}"),
    LicenseTemplate(
        "cc-by-sa",
        "{Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("gpl", f"{_FREE_SOFTWARE_CLAUSE} {{GNU General Public License}}"),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License}, {version 3}"
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "{GNU General Public License} as published by the Free Software Foundation, either"
            f" {{version {version}}} of the License, or (at your option) any later version",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to {deal in the Software}"
        " without restriction",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_LABELS.items()
    ),
    *(LicenseTemplate(*fields) for fields in _FULL_TEXT_LICENSES),
)
