"""Templates for common license notices and the terms category of each license."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """A license notice template: license id (SPDX where available), terms category and text."""

    license: str
    terms: str
    text: str


# Maps each license id to its terms category, followed by the names used in one-line notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "CC BY-NC-ND 4.0"),
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {} as published by the Free Software Foundation, either version {} of the License,"
    " or (at your option) any later version."
)

# A distinctive passage from each license's full text or standard file header.
_STANDARD_PASSAGES = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_NOTICE.format("General Public License", 2),
    "GPL-3.0": _GNU_NOTICE.format("General Public License", 3),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public License", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public License", 3),
}


def common_templates() -> list[Template]:
    """Return one-line notices, SPDX tags and standard passages for widely used licenses."""
    templates = [Template("All-Rights-Reserved", "reserved", "All rights reserved.")]
    for license_id, (terms, *names) in _LICENSES.items():
        texts = [f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES]
        texts.append(f"SPDX-License-Identifier: {license_id}")
        if license_id in _STANDARD_PASSAGES:
            texts.append(_STANDARD_PASSAGES[license_id])
        templates += [Template(license_id, terms, text) for text in texts]
    return templates
