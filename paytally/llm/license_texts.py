"""Full licence texts, standard file headers and short notices, each with its SPDX identifier.

``licenses`` holds the full texts.  Three more are made from a sibling's text by
the passages in which they differ; those serve to tell texts apart and are not
to be given out as licences.
"""

from __future__ import annotations

import re
from pathlib import Path

GNU = (("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))
GNU_NOTICES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.",
    "under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License",
    "under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation",
    "This work is licensed under the GNU {kind}General Public License, version {version}.",
    "This program is free software under the GNU {kind}General Public License, version {version}.",
    "Licensed under the GNU {kind}General Public License, version {version}.",
)
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Released under the Apache 2.0 license."),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT OR Apache-2.0", "MIT OR Apache-2.0"),
    ("Apache-2.0 OR MIT", "Apache-2.0 OR MIT"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an \"AS IS\" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and limitations under the License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the CC0 Public Domain Dedication along with this software."),
)

_AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software.

"""
_NON_COMMERCIAL = """NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation.
"""


def _replaced(text: str, *changes: tuple[str, str]) -> str:
    for old, new in changes:
        text, found = re.subn(old, new, text, flags=re.DOTALL)
        if not found:
            raise ValueError(f"the text has no passage {old!r}")
    return text


def full_texts() -> list[tuple[str, str]]:
    """Every licence's whole text."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    texts["AGPL-3.0"] = _replaced(
        texts["GPL-3.0"], (r"  13\. Use with.*?(?=  14\. )", _AFFERO), ("GNU GENERAL", "GNU AFFERO GENERAL"), (r"GNU\s+General", "GNU Affero General"))
    texts["CC-BY-4.0"] = _replaced(
        texts["CC-BY-SA-4.0"], ("Attribution-ShareAlike", "Attribution"), (r"  c\. BY-SA Compatible.*?(?=  d\. )", ""), (r"  g\. License Elements.*?(?=  h\. )", ""),
        (r"            b\. Additional offer.*?(?=            c\. )", ""), (r"  b\. ShareAlike\..*?(?=Section 4)", ""))
    texts["CC-BY-NC-4.0"] = _replaced(
        texts["CC-BY-4.0"], (r"\bAttribution(?= 4\.0)", "Attribution-NonCommercial"), (r"(?=  k\. Share means)", _NON_COMMERCIAL),
        (r"(in whole or\s+in part|Share Adapted Material)(?=[;.])", r"\1 for NonCommercial purposes only"),
        ("(?<=right to collect such royalties)", ", including when the Licensed Material is used other than for NonCommercial purposes"))
    return sorted(texts.items())


def notices() -> list[tuple[str, str]]:
    """Headers and short notices, as projects write them at the head of a file or in a licence file."""
    found = list(NOTICES)
    for name, kind, version in GNU:
        spdx = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
        found += [(spdx, text.format(kind=kind, version=version)) for text in GNU_NOTICES]
        found += [(spdx, f"SPDX-License-Identifier: {spdx}-{end}") for end in ("only", "or-later")]
    for short, name in CREATIVE_COMMONS:
        found += [(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."), (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")]
    return found + [(name, f"SPDX-License-Identifier: {name}") for name, _ in full_texts()]
