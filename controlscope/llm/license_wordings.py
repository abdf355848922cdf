"""Usual wordings of license notices, by SPDX id.

Related licenses share most of their sentences. Each wording therefore has a
mark, a regular expression over the words around it in lower case, that tells
the version or variant: the version line, Lesser or Affero, ShareAlike, the
clause that follows. A wording that several variants share is general: it
counts only where nothing near it tells the variant, and then has the name
without a version (GPL, BSD).
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Wording(NamedTuple):
    license: str
    text: str
    mark: str = ""
    family: str = ""
    general: bool = False


# Names that follow words such as "licensed under the".
NAMES = {
    "Apache-2.0": ["Apache License Version 2", "Apache License v2", "Apache License 2", "Apache 2", "Apache Software License 2", "Apache Software License Version 2"],
    "Apache-1.1": ["Apache License Version 1.1", "Apache Software License Version 1.1", "Apache 1.1"],
    "MIT": ["MIT License", "MIT X11 License", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT 0 License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2 Clause", "2 Clause BSD", "two clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3 Clause", "3 Clause BSD", "three clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4 Clause", "4 Clause BSD", "four clause BSD", "Original BSD License"],
    "BSD": ["BSD License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License v 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License v 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License"],
    "EUPL-1.1": ["EUPL v1.1", "EUPL 1.1", "European Union Public Licence v1.1"],
    "EUPL-1.2": ["EUPL v1.2", "EUPL v 1.2", "EUPL 1.2", "European Union Public Licence v1.2", "European Union Public Licence 1.2"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License version 2.0"],
    "Zlib": ["zlib License", "zlib libpng License"],
    "Unlicense": ["The Unlicense", "Unlicense License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0", "Creative Commons Zero", "CC0 License"],
}
for _id, _name, _short, _versions in (("GPL", "GNU General Public License", "GPL", ("1", "2", "3")), ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")), ("LGPL", "GNU Library General Public License", "", ("2",)), ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)), ("GFDL", "GNU Free Documentation License", "GFDL", ("1.1", "1.2", "1.3"))):
    NAMES.setdefault(_id, []).append(_name)
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        _own = NAMES.setdefault(f"{_id}-{_full}", [])
        _own += [f"{_name} {v}{_version}" for v in ("version ", "v", "v ", "")]
        if _short:
            _own += [f"{_short} {v}{_version}" for v in ("version ", "v", "")] + [f"{_short}v{_version}"]
for _id, _name in (("BY", "Attribution"), ("BY-SA", "Attribution ShareAlike"), ("BY-SA", "Attribution Share Alike"), ("BY-ND", "Attribution NoDerivatives"), ("BY-ND", "Attribution NoDerivs"), ("BY-NC", "Attribution NonCommercial"), ("BY-NC-SA", "Attribution NonCommercial ShareAlike"), ("BY-NC-SA", "Attribution NonCommercial Share Alike"), ("BY-NC-ND", "Attribution NonCommercial NoDerivatives"), ("BY-NC-ND", "Attribution NonCommercial NoDerivs")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES.setdefault(f"CC-{_id}-{_version}", []).extend({f"Creative Commons {_name} {_version}": 0, f"Creative Commons {_name} License {_version}": 0, f"CC {_id} {_version}": 0})

_LEAD = "(under|by|of|or|and|identifier)( the| a| an)?( terms of the)?( gnu)?"
_UNVERSIONED = ("GPL", "LGPL", "AGPL", "GFDL", "BSD")


def plain(text: str) -> str:
    """Words in lower case, one space apart."""
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())


def _family(license: str) -> str:
    """Licenses that a general wording may stand for; MIT is its own."""
    return "" if license == "MIT" else license.split("-")[0]


def _named(name: str) -> str:
    """A mark for a name after words that grant; "2" is not the start of "2.1"."""
    return f" {_LEAD} {name} " + ("(?![1-9] )" if re.search("(?<![0-9] )[0-9]$", name) else "")


_GRANT = "free software you can redistribute it and or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
_FURNISHED = "and to permit persons to whom the Software is furnished to do so"
_ANY_PURPOSE = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"

WORDINGS = [
    Wording("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "license version 2 0"),
    Wording("MIT", "Released under the MIT License."),
    Wording("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general public license version 3 ", "GPL"),
    Wording("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Wording("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "commons attribution 4 0 "),
    Wording("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "licenses license 2 0"),
    Wording("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "", "MIT", True),
    Wording("MIT-0", _FURNISHED, "to do so the software is provided", "MIT"),
    *(Wording("ISC", _ANY_PURPOSE.format(link), "hereby granted provided that") for link in ("and/or", "and")),
    *(Wording("0BSD", _ANY_PURPOSE.format(link), "hereby granted the software is provided") for link in ("and/or", "and")),
    Wording("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "", "BSD", True),
    Wording("BSD-2-Clause", _BINARY, "with the distribution this software is provided", "BSD"),
    Wording("BSD-3-Clause", _BINARY, "with the distribution (3 |c )?(neither )?the names? of", "BSD"),
    Wording("BSD-4-Clause", _BINARY, "with the distribution (3 |c )?all advertising materials", "BSD"),
    Wording("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "license v 2 0"),
    Wording("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "person or organization"),
    Wording("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose"),
    Wording("Unlicense", "This is free and unencumbered software released into the public domain"),
    Wording("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]
for _id, _kind, _versions in (("GPL", "", ("1", "2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", ("2",)), ("AGPL", "Affero ", ("3",))):
    _of = f"gnu {_kind.lower()}general public license"
    WORDINGS.append(Wording(_id, _GRANT.format(_kind), _of, _id, True))
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        WORDINGS.append(Wording(f"{_id}-{_full}", _GRANT.format(_kind), f"{_of} as published by the free software foundation (either )?version {plain(_version)} (?!\\d)", _id))
for _license, _names in NAMES.items():
    for _name in dict.fromkeys(map(plain, _names)):
        WORDINGS.append(Wording(_license, _name, _named(_name), _family(_license), _license in _UNVERSIONED))
    if _license not in _UNVERSIONED:
        _tag = f"license identifier {plain(_license)}"
        WORDINGS.append(Wording(_license, _tag, f" spdx {_tag} " + ("(?!0 )" if _license == "MIT" else ""), _family(_license)))
        _field = f"license {plain(_license)}"  # as in package metadata
        WORDINGS.append(Wording(_license, _field, f" {_field} (?!\\d)", _family(_license)))

# Short statements, names that need no granting words before them, and the
# headings of full license texts.
WORDINGS += [
    Wording("MIT", "MIT licensed"),
    Wording("Artistic-2.0", "Artistic License 2.0"),
    Wording("CC-BY-4.0", "CC BY 4.0"),
    Wording("Apache-2.0", "Apache License Version 2.0, January 2004", "license version 2 0 january"),
    Wording("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", " gnu general public license version 2 june", "GPL"),
    Wording("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", " gnu general public license version 3 29 june", "GPL"),
    Wording("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", " lesser general public license version 3 29 june", "LGPL"),
    Wording("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", " affero general public license version 3 19 november", "AGPL"),
    Wording("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", "license version 2 0 1 definitions"),
]
