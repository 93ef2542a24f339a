"""Templates for the standard notices and opening clauses of common public licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text gets ``label`` if a passage contains most of ``wording`` in order and every key phrase verbatim."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


# Licence names mapped to their labels. These match anywhere in a text, regardless of context.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_SPDX_IDENTIFIERS = (
    *(
        "MIT",
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    *("MPL-2.0", "EPL-2.0", "ISC", "Zlib", "BSL-1.0", "Unlicense", "CC0-1.0"),
)
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _exact_template(label: str, wording: str) -> LicenseTemplate:
    return LicenseTemplate(label, wording, (wording,))


TEMPLATES = (
    *[
        _exact_template(name.lower(), f"SPDX-License-Identifier: {name}")
        for name in _SPDX_IDENTIFIERS
    ],
    *[
        _exact_template(label, f"{name}, {version}")
        for label, (name, version) in _GNU_LICENSES.items()
    ],
    *[
        LicenseTemplate(
            label,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            f"as published by the Free Software Foundation, either {version} of the License",
            (name, version),
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ],
    *[_exact_template(label, label) for label in _CREATIVE_COMMONS_LICENSES],
    *[
        _exact_template(label, f"Creative Commons {terms}")
        for label, terms in _CREATIVE_COMMONS_LICENSES.items()
    ],
    _exact_template("cc0-1.0", "CC0 1.0 Universal"),
    _exact_template("apache-2.0", "Apache License, Version 2.0"),
    _exact_template("bsl-1.0", "Boost Software License, Version 1.0"),
    _exact_template("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("including commercial applications", "redistribute it freely"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
