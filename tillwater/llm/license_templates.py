"""License notice templates and keywords for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    text: str


def _build_gnu_templates(license_id: str, name: str, version: str) -> list[Template]:
    return [
        Template(license_id, f"Licensed under the GNU {name}, version {version}."),
        Template(
            f"{license_id}-or-later",
            f"Licensed under the GNU {name}, version {version} or later.",
        ),
        Template(
            f"{license_id}-or-later",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} as published by the Free Software Foundation, either "
            f"version {version} of the License, or (at your option) any later version.",
        ),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[Template]:
    scope_by_version = {
        "4.0": "International",
        "3.0": "Unported",
        "2.5": "Generic",
        "2.0": "Generic",
    }
    return [
        Template(f"CC-{code}-{version}", text)
        for version, scope in scope_by_version.items()
        for text in (
            f"Licensed under CC {code} {version}.",
            f"Licensed under a Creative Commons {name} {version} {scope} License.",
        )
    ]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Standard one-line notices, headers and grant clauses of common licenses.
_NOTICES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    Template(
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0.",
    ),
    *_build_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("MIT", "Licensed under the MIT License."),
    Template("MIT", "Released under the MIT License."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict.fromkeys(notice.license for notice in _NOTICES)
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Every template contains at least one of these substrings. Text near a match is a candidate block.
CUE_WORDS = (
    "copyright",
    "domain",
    "licenc",
    "licens",
    "permission",
    "redistribut",
    "reserved",
)

# Adding or removing one of these words, or a number, changes or negates the license.
DECISIVE_WORDS = frozenset(
    "affero apache boost bsd eclipse gnu lesser mit mozilla nc nd neither never no noderivatives "
    "noderivs non noncommercial not only sa sharealike".split()
)
