"""What licenses look like in a text: ordered signature rules for ``license_scan``.

A rule is a label, a level, a word that every match holds, and a regular expression over a text's words with
one space between them, without regard to the case of A to Z. Levels rank the evidence: 4 for the wording of a license or its notice, 3 for
a name with a version or an identifier, 2 for a name, 1 for a hint that rights are claimed.
"""

from __future__ import annotations

Rule = tuple[str, int, str, str]

# Licenses with many versions are written out by rule: label, name, word in the name, short name, versions.
GNU = [
    ("gpl", "(?:gnu )?general public licen[cs]e", "general", "gpl", ["1.0", "2.0", "3.0"]),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e", "general", "lgpl", ["2.0", "2.1", "3.0"]),
    ("agpl", "(?:gnu )?affero general public licen[cs]e", "affero", "agpl", ["1.0", "3.0"]),
    ("gfdl", "(?:gnu )?free documentation licen[cs]e", "documentation", "gfdl", ["1.1", "1.2", "1.3"]),
]
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:s|atives)",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:s|atives)",
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

WRITTEN: list[Rule] = [
    # permissive: wording
    ("mit", 4, "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", 4, "merchantability", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("mit", 4, "substantial", "shall be included in all copies or substantial portions of the software"),
    ("isc", 4, "modify", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", 4, "disclaims", "the author disclaims all warranties with regard to this software including all implied warranties"),
    ("bsd", 4, "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", 4, "redistributions", "redistributions (?:of source code must retain|in binary form must reproduce) the above copyright notice"),
    ("bsd-3-clause", 4, "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", 4, "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", 4, "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", 4, "conditions", "without warranties or conditions of any kind either express or implied see the license"),
    ("zlib", 4, "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", 4, "altered", "altered source versions must be plainly marked as such"),
    ("bsl-1.0", 4, "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("unlicense", 4, "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", 4, "fuck", "you just do what the fuck you want to"),
    ("beerware", 4, "beer", "you can buy me a beer in return"),
    ("artistic", 4, "artistic", "under the (?:same )?terms of (?:either )?the artistic licen[cs]e"),
    # permissive: names and identifiers
    ("mit", 3, "spdx", "spdx license identifier mit"),
    ("apache-2.0", 3, "apache", "apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("apache-2.0", 3, "apache", "apache 2(?: 0)?(?: licen[cs]e)?"),
    ("apache-1.1", 3, "apache", "apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    ("apache-1.0", 3, "apache", "apache (?:software )?licen[cs]e (?:version |v ?)?1 0"),
    ("apache", 2, "apache", "apache (?:software )?licen[cs]e"),
    ("apache-2.0", 3, "asl2", "asl2"),
    ("mit", 2, "license", "(?:the )?(?:mit|expat|x11) license"),
    ("mit", 2, "licence", "(?:the )?(?:mit|expat|x11) licence"),
    ("mit", 2, "licensed", "licensed under (?:the )?(?:terms of )?(?:the )?mit"),
    ("mit-0", 3, "attribution", "mit no attribution"),
    ("bsd-2-clause", 3, "bsd", "bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-2-clause", 3, "bsd", "(?:2|two) clause bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", 3, "bsd", "(?:simplified|freebsd) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", 3, "bsd", "bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", 3, "bsd", "(?:3|three) clause bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", 3, "bsd", "(?:new|modified|revised) bsd(?: licen[cs]e)?"),
    ("bsd-4-clause", 3, "bsd", "(?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?"),
    ("bsd", 2, "bsd", "bsd (?:style )?licen[cs]e"),
    ("0bsd", 3, "0bsd", "0bsd"),
    ("isc", 2, "isc", "isc licen[cs]e"),
    ("zlib", 2, "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", 2, "libpng", "libpng licen[cs]e"),
    ("bsl-1.0", 3, "boost", "boost software licen[cs]e(?: version)?(?: 1 0)?"),
    ("unlicense", 2, "unlicense", "(?:the )?unlicense"),
    ("wtfpl", 2, "wtfpl", "wtfpl"),
    ("beerware", 2, "beerware", "beerware(?: licen[cs]e)?"),
    ("artistic-2.0", 3, "artistic", "artistic licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("artistic-1.0", 3, "artistic", "artistic licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("artistic", 2, "artistic", "artistic licen[cs]e"),
    ("ncsa", 2, "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("psf", 2, "python", "python software foundation licen[cs]e"),
    ("python-2.0", 3, "python", "python licen[cs]e (?:version )?2 0"),
    ("php-3.0", 3, "php", "php licen[cs]e (?:version |v ?)?3 0"),
    ("php-3.01", 3, "php", "php licen[cs]e (?:version |v ?)?3 01"),
    ("php", 2, "php", "php licen[cs]e"),
    ("ruby", 2, "ruby", "ruby licen[cs]e"),
    ("postgresql", 2, "postgresql", "postgresql licen[cs]e"),
    ("openssl", 2, "openssl", "openssl(?: ssleay)? licen[cs]e"),
    ("curl", 2, "curl", "curl licen[cs]e"),
    ("icu", 2, "icu", "icu licen[cs]e"),
    ("unicode", 2, "unicode", "unicode (?:inc )?licen[cs]e(?: agreement)?"),
    ("w3c", 2, "w3c", "w3c software(?: notice and)?(?: document)? licen[cs]e"),
    ("afl-3.0", 3, "academic", "academic free licen[cs]e(?: version| v)? 3(?: 0)?"),
    ("afl", 2, "academic", "academic free licen[cs]e"),
    ("ecl-2.0", 3, "educational", "educational community licen[cs]e(?: version| v)? 2(?: 0)?"),
    ("ms-pl", 3, "microsoft", "microsoft public licen[cs]e"),
    ("ms-pl", 3, "ms", "ms pl"),
    ("upl-1.0", 3, "universal", "universal permissive licen[cs]e"),
    ("blueoak-1.0.0", 3, "oak", "blue oak model licen[cs]e"),
    ("mulanpsl-2.0", 3, "mulan", "mulan permissive software licen[cs]e"),
    ("hpnd", 3, "historical", "historical permission notice and disclaimer"),
    # copyleft: wording
    ("gpl", 4, "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", 4, "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl", 4, "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("gpl", 4, "hope", "is distributed in the hope that it will be useful but without any warranty"),
    ("gfdl", 4, "invariant", "with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts"),
    ("mpl-2.0", 4, "mozilla", "subject to the terms of the mozilla public licen[cs]e (?:version |v ?)2 0"),
    ("mpl-1.1", 4, "mozilla", "subject to the mozilla public licen[cs]e version 1 1"),
    ("epl", 4, "eclipse", "made available under the terms of the eclipse public licen[cs]e"),
    # copyleft: names and identifiers
    ("gpl", 2, "gpl", "(?:gnu )?gpl"),
    ("lgpl", 2, "lgpl", "(?:gnu )?lgpl"),
    ("agpl", 2, "agpl", "(?:gnu )?agpl"),
    ("gpl", 2, "general", "gnu general public licen[cs]e"),
    ("lgpl", 2, "general", "gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl", 2, "affero", "affero general public licen[cs]e"),
    ("gfdl", 2, "documentation", "gnu free documentation licen[cs]e"),
    ("mpl-2.0", 3, "mozilla", "mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("mpl-1.1", 3, "mozilla", "mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl-1.0", 3, "mozilla", "mozilla public licen[cs]e (?:version |v ?)?1 0"),
    ("mpl", 2, "mozilla", "mozilla public licen[cs]e"),
    ("mpl-2.0", 3, "mpl", "mpl 2 0"),
    ("mpl-1.1", 3, "mpl", "mpl 1 1"),
    ("epl-2.0", 3, "eclipse", "eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("epl-1.0", 3, "eclipse", "eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("epl", 2, "eclipse", "eclipse public licen[cs]e"),
    ("cddl-1.1", 3, "cddl", "cddl (?:version )?1 1"),
    ("cddl-1.0", 3, "cddl", "cddl (?:version )?1 0"),
    ("cddl", 2, "distribution", "common development and distribution licen[cs]e"),
    ("cpl-1.0", 3, "common", "common public licen[cs]e(?: version)? 1 0"),
    ("cpl", 2, "common", "common public licen[cs]e"),
    ("ipl-1.0", 2, "ibm", "ibm public licen[cs]e"),
    ("apsl", 2, "apple", "apple public source licen[cs]e"),
    ("qpl-1.0", 2, "qpl", "(?:q public licen[cs]e )?qpl"),
    ("osl-3.0", 3, "osl", "osl 3 0"),
    ("osl", 2, "open", "open software licen[cs]e"),
    ("eupl-1.2", 3, "eupl", "eupl (?:v ?)?1 2"),
    ("eupl", 2, "european", "european union public licen[cs]e"),
    ("cecill", 2, "cecill", "cecill(?: [abc])?(?: licen[cs]e)?"),
    ("ms-rl", 3, "reciprocal", "microsoft reciprocal licen[cs]e"),
    ("cern-ohl", 2, "cern", "cern open hardware licen[cs]e"),
    ("sspl-1.0", 3, "server", "server side public licen[cs]e"),
    ("busl-1.1", 3, "business", "business source licen[cs]e(?: version)?(?: 1 1)?"),
    # content, data, fonts and models
    ("cc0-1.0", 3, "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", 3, "universal", "creative commons zero(?: v)?(?: 1 0)? universal"),
    ("cc", 2, "creative", "creative commons(?: licen[cs]e)?"),
    ("public-domain", 2, "domain", "(?:released |placed |dedicated )(?:in|into|to) the public domain"),
    ("public-domain", 1, "domain", "public domain"),
    ("pddl", 3, "dedication", "public domain dedication and licen[cs]e"),
    ("odbl", 3, "database", "open (?:data commons )?database licen[cs]e"),
    ("odbl", 3, "odbl", "odbl(?: 1 0)?"),
    ("odc-by", 3, "commons", "open data commons attribution licen[cs]e"),
    ("ogl", 2, "government", "open government licen[cs]e"),
    ("ofl-1.1", 3, "font", "(?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?"),
    ("openrail", 2, "openrail", "(?:creativeml )?openrail(?: m)?"),
    ("llama", 2, "llama", "llama (?:[0-9] )*community licen[cs]e"),
    # claims of rights
    ("proprietary", 4, "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", 4, "prohibited", "(?:unauthori[sz]ed )?(?:copying|reproduction|distribution)(?: or \\w+)? (?:of this \\w+ )?(?:\\w+ ){0,6}?is strictly prohibited"),
    ("proprietary", 3, "reproduced", "no part of this (?:publication|book|document|work) may be reproduced"),
    ("proprietary", 2, "proprietary", "proprietary licen[cs]e"),
    ("eula", 2, "user", "end user licen[cs]e agreement"),
    ("shareware", 2, "shareware", "shareware"),
    ("copyright", 1, "copyright", "copyright (?:c )?(?:[12][0-9]{3} )*[^ ]+"),
    ("copyright", 1, "copyrighted", "copyrighted (?:material|work|content)"),
    ("license", 1, "license", "(?:see|read) (?:the )?(?:license|license (?:file|txt|md))"),
]


def _spaced(version: str) -> str:
    return version.replace(".", " ")


def _versions() -> list[Rule]:
    """The rules of the licenses with many versions."""
    rules: list[Rule] = []
    for label, name, word, short, versions in GNU:
        for version in versions:
            number = _spaced(version.removesuffix(".0")) + ("(?: 0)?" if version.endswith(".0") else "")
            later = "(?: only| or later| or at your option any later version| or any later version)?"
            rules.append((f"{label}-{version}", 3, word, f"{name} (?:version |v ?)?{number}{later}"))
            rules.append((f"{label}-{version}", 3, short, f"(?:gnu )?{short} (?:version |v ?)?{number}{later}"))
            joined = f"{short}v{_spaced(version.removesuffix('.0'))}"
            rules.append((f"{label}-{version}", 3, joined.split()[0], joined))
    for label, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            short, number = label.replace("-", " "), _spaced(version)
            rules.append((f"cc-{label}-{version}", 3, "cc", f"cc {short} {number}"))
            rules.append((f"cc-{label}-{version}", 3, "creative", f"creative commons {name}(?: licen[cs]e)? {number}"))
            rules.append((f"cc-{label}-{version}", 3, "creativecommons", f"creativecommons org licenses {short} {number}"))
        rules.append((f"cc-{label}", 2, "cc", f"cc {label.replace('-', ' ')}"))
    return rules


RULES: list[Rule] = WRITTEN + _versions()
