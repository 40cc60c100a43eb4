"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass

DECLARATION = "declaration"
NAME = "name"
NOTICE = "notice"


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a license.

    Attributes:
        label: The license identifier.
        kind: ``declaration`` for the few short phrases that are counted separately, ``name`` for
            other short mentions, and ``notice`` for an excerpt of the license text.
        text: The text to match. Square brackets mark key phrases, which must match word for word;
            at least one is required. Case and punctuation are ignored.
    """

    label: str
    kind: str
    text: str


# Short license declarations, keyed by label.
_DECLARATIONS = {
    "mit": "under the MIT license",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

# Other common license names, keyed by label.
_NAMES = {
    "mit": ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
    "apache-2": (
        "Apache License 2.0",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd-2": ("BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "bsd-3": ("BSD-3-Clause", "3-Clause BSD License", "New BSD License"),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "gpl": ("GNU General Public License", "GNU GPL", "SPDX-License-Identifier: GPL"),
    "gpl-2": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "gpl-3": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "agpl": ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "mpl-2": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL-2.0",
    ),
    "epl": ("Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "all-rights-reserved": ("All rights reserved",),
}

_BSD_CONDITIONS = """
    [Redistribution and use in source and binary forms], with or without modification, are
    permitted provided that the following conditions are met: [Redistributions of source code] must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    [Redistributions in binary form] must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GPL_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    [GNU General Public License] as published by the Free Software Foundation, either
    [version {version}] of the License, or (at your option) any later version."""

# The opening of each license's published text or standard notice, keyed by label.
_NOTICES = {
    "mit": """
        [Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        [without restriction], including without limitation the rights to use, copy, modify, merge,
        publish, distribute, [sublicense], and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "apache-2": """
        you may not use this file except [in compliance with the License]. You may obtain a copy of
        the License at http://www.[apache.org/licenses/LICENSE-2.0]""",
    "bsd-2": f"{_BSD_CONDITIONS} [This software is provided] by the copyright holders",
    "bsd-3": f"""{_BSD_CONDITIONS}
        Neither the name of the copyright holder nor the names of its contributors may be used to
        [endorse or promote products] derived from this software without specific prior written
        permission.""",
    "isc": """
        [Permission to use, copy, modify], and/or distribute this software [for any purpose with or
        without fee] is hereby granted, [provided that] the above copyright notice and this
        permission notice appear in all copies.""",
    "gpl-2": _GPL_NOTICE.format(version=2),
    "gpl-3": _GPL_NOTICE.format(version=3),
    "mpl-2": """
        This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is [free and unencumbered software] released into the [public domain]. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    "zlib": """
        [Permission is granted to anyone to use this software] for any purpose, including commercial
        applications, and to [alter it and redistribute it freely], subject to the following
        restrictions""",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, DECLARATION, f"[{text}]")
        for label, text in _DECLARATIONS.items()
    ),
    *(
        LicenseTemplate(label, NAME, f"[{text}]")
        for label, texts in _NAMES.items()
        for text in texts
    ),
    *(LicenseTemplate(label, NOTICE, text) for label, text in _NOTICES.items()),
)
