"""Signatures by which licence notices are recognised.

Patterns are matched against lower-case text whose words are joined by single spaces, so
punctuation, line breaks and letter case never matter. A signature applies only to texts that
contain its keyword, which is therefore a word of everything its pattern matches. Priority 1 outranks
2, which outranks 3: explicit identifiers, then sentences that grant or name a licence, then loose
mentions.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    keyword: str
    pattern: str
    label: str
    priority: int


# A version number in words: "v2", "version 2 0", "2".
VERSION = r"(?: (?:v|version )?\d+(?: \d+)?)?"

# Label, keyword, and how a notice names the licence.
NAMES: tuple[tuple[str, str, str], ...] = (
    ("afl", "academic", r"academic free"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("apache", "apache", r"apache(?: software)?"),
    ("artistic", "artistic", r"artistic"),
    ("beerware", "beerware", r"beerware"),
    ("boost", "boost", r"boost software"),
    ("bsd", "bsd", r"(?:new |modified |simplified |revised |original )?(?:[234] clause )?bsd(?: [234] clause)?"),
    ("bsd", "freebsd", r"(?:new |modified |simplified |revised |original )?(?:[234] clause )?freebsd(?: [234] clause)?"),
    ("bsl", "business", r"business source"),
    ("cddl", "distribution", r"common development and distribution"),
    ("cecill", "cecill", r"cecill"),
    ("cpl", "common", r"common public"),
    ("creative-commons", "creative", r"creative commons(?: (?:attribution|zero))?(?: (?:non ?commercial|share ?alike|no ?deriv\w*))*"),
    ("ecl", "educational", r"educational community"),
    ("elastic", "elastic", r"elastic"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "european", r"european union public"),
    ("fdl", "documentation", r"(?:gnu )?free documentation"),
    ("gpl", "gnu", r"gnu general public"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library", r"gnu library general public"),
    ("lppl", "latex", r"latex project public"),
    ("mit", "mit", r"mit"),
    ("mpl", "mozilla", r"mozilla public"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("mulan", "mulan", r"mulan permissive software"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source"),
    ("odbl", "database", r"open (?:data commons open )?database"),
    ("ofl", "font", r"(?:sil )?open font"),
    ("openssl", "openssl", r"openssl"),
    ("osl", "open", r"open software"),
    ("php", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python", r"python software foundation"),
    ("ruby", "ruby", r"ruby"),
    ("sspl", "server", r"server side public"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl", "universal", r"universal permissive"),
    ("wtfpl", "fuck", r"do what the fuck you want to public"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("zpl", "zope", r"zope public"),
)

# How notices refer to a licence by name; "{}" is the name. Pattern and priority.
FORMS: tuple[tuple[str, int], ...] = (
    (r"(?:re)?licen[sc]ed under(?: the)?(?: terms of(?: the)?)? {}(?: licen[sc]e)?" + VERSION, 2),
    (r"(?:released|distributed|available|provided|published|covered) under(?: the)?(?: terms of(?: the)?)? {}(?: licen[sc]e)?" + VERSION, 2),
    (r"(?:subject to|terms of|accordance with|governed by)(?: the)? {} licen[sc]e" + VERSION, 2),
    (r"{} licen[sc]e" + VERSION, 3),
)

# Machine-readable identifiers, as they follow "SPDX-License-Identifier:". Label and first words.
IDENTIFIERS: tuple[tuple[str, str], ...] = (
    ("agpl", "agpl"), ("apache", "apache"), ("artistic", "artistic"), ("boost", "bsl 1"), ("bsd", "(?:0bsd|bsd)"),
    ("cc0", "cc0"), ("cc-by", "cc by"), ("cddl", "cddl"), ("epl", "epl"), ("eupl", "eupl"), ("fdl", "gfdl"),
    ("gpl", "gpl"), ("isc", "isc"), ("lgpl", "lgpl"), ("mit", "mit"), ("mpl", "mpl"), ("ms-pl", "ms pl"),
    ("ncsa", "ncsa"), ("odbl", "odbl"), ("ofl", "ofl"), ("postgresql", "postgresql"), ("psf", "psf"),
    ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("zlib", "zlib"),
)

# Sentences and addresses that stand in one licence only.
PHRASES: tuple[Signature, ...] = (
    Signature("apache", r"apache org licenses license" + VERSION, "apache", 1),
    Signature("gnu", r"gnu org licenses agpl\w*", "agpl", 1),
    Signature("gnu", r"gnu org licenses lgpl\w*", "lgpl", 1),
    Signature("gnu", r"gnu org licenses gpl\w*", "gpl", 1),
    Signature("gnu", r"gnu org licenses fdl\w*", "fdl", 1),
    Signature("mozilla", r"mozilla org mpl" + VERSION, "mpl", 1),
    Signature("creativecommons", r"creativecommons org publicdomain zero" + VERSION, "cc0", 1),
    Signature("creativecommons", r"creativecommons org licenses by nc nd" + VERSION, "cc-by-nc-nd", 1),
    Signature("creativecommons", r"creativecommons org licenses by nc sa" + VERSION, "cc-by-nc-sa", 1),
    Signature("creativecommons", r"creativecommons org licenses by nc" + VERSION, "cc-by-nc", 1),
    Signature("creativecommons", r"creativecommons org licenses by nd" + VERSION, "cc-by-nd", 1),
    Signature("creativecommons", r"creativecommons org licenses by sa" + VERSION, "cc-by-sa", 1),
    Signature("creativecommons", r"creativecommons org licenses by" + VERSION, "cc-by", 1),
    Signature("cc", r"cc by nc nd" + VERSION, "cc-by-nc-nd", 2),
    Signature("cc", r"cc by nc sa" + VERSION, "cc-by-nc-sa", 2),
    Signature("cc", r"cc by nc" + VERSION, "cc-by-nc", 2),
    Signature("cc", r"cc by nd" + VERSION, "cc-by-nd", 2),
    Signature("cc", r"cc by sa" + VERSION, "cc-by-sa", 2),
    Signature("cc0", r"cc0" + VERSION, "cc0", 2),
    Signature("permission", r"permission is hereby granted free of charge to any person obtaining a copy", "mit", 1),
    Signature("warranty", r"the software is provided as is without warranty of any kind", "mit", 2),
    Signature("permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose", "isc", 1),
    Signature("redistribution", r"redistribution and use in source and binary forms with or without modification", "bsd", 1),
    Signature("endorse", r"neither the name of .{1,80}? may be used to endorse or promote products", "bsd", 1),
    Signature("gnu", r"under the terms of the gnu affero general public license", "agpl", 1),
    Signature("gnu", r"under the terms of the gnu lesser general public license", "lgpl", 1),
    Signature("gnu", r"under the terms of the gnu general public license", "gpl", 1),
    Signature("gplv2", r"gplv2", "gpl", 2),
    Signature("gplv3", r"gplv3", "gpl", 2),
    Signature("lgplv2", r"lgplv2", "lgpl", 2),
    Signature("lgplv3", r"lgplv3", "lgpl", 2),
    Signature("unencumbered", r"free and unencumbered software released into the public domain", "unlicense", 1),
    Signature("domain", r"(?:placed |released |dedicated )?(?:in|into|to) the public domain", "public-domain", 2),
    Signature("altered", r"altered source versions must be plainly marked as such", "zlib", 1),
    Signature("proprietary", r"proprietary and confidential", "proprietary", 2),
    Signature("permission", r"(?:may|must) not be (?:reproduced|copied|redistributed) without (?:the )?(?:prior |written )*permission", "restricted", 2),
    Signature("prohibited", r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \w+){0,8}? (?:is )?(?:strictly )?prohibited", "restricted", 2),
    Signature("copyright", r"copyright (?:c )?(?:19|20)\d\d", "copyright", 3),
)


def signatures() -> tuple[Signature, ...]:
    """All signatures in the order in which they are tried."""
    named = [Signature(keyword, form.replace("{}", f"(?:{name})"), label, priority)
             for form, priority in FORMS for label, keyword, name in NAMES]
    identified = [Signature("spdx", rf"spdx license identifier {name}(?: [a-z0-9]+)?", label, 1)
                  for label, name in IDENTIFIERS]
    return tuple(sorted([*identified, *PHRASES, *named], key=lambda s: s.priority))
