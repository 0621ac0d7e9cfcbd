"""Licence signatures: patterns for licence texts, licence names and common notices.

A signature is a regular expression matched against normalized text (lowercase words joined by single spaces), so
"Apache-2.0" becomes `apache 2 0`. Keywords in angle brackets act as a prefilter: a signature is only evaluated if
the text contains one of them as a whole word. `~` is a placeholder for an optional version prefix, such as "v".
"""

# Phrases that are always reported, even when contained in another match.
BASE_PHRASES = {
    "mit": ["under the <mit> license"],
    "apache-2": ["<apache> license version 2"],
    "cc-by-nc": ["cc by <nc>"],
}

# Statements that a licence does not apply. They have no label and only suppress the licence names they contain.
NEGATIONS = {
    "": [
        r"(?:not|never|no longer) <licensed|released|available|distributed> under (?:\S+ ){0,6}licen[sc]e",
        r"(?:not|never) (?:in|part of) the public <domain>",
        r"<incompatible> with the (?:\S+ ){0,5}licen[sc]e",
    ],
}

_BSD_OPENING = "<redistribution> and use in source and binary forms"
_OR_LATER = (
    r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)"
)
_FSF_CLAUSE = r"(?: as published by the free software foundation)?(?: either)?"

# Excerpts from the licence texts.
LICENSE_TEXTS = {
    "0bsd": [
        "permission to use copy modify and or distribute this software for any purpose with or without <fee> is hereby "
        "granted the software is provided"
    ],
    "afl": [
        "this <academic> free license the license applies to any original work of authorship"
    ],
    "agpl-3": ["the gnu <affero> general public license is a free copyleft license"],
    "apache-1.1": [
        "this product includes software developed by the <apache> software foundation"
    ],
    "apache-2": [
        "<apache> license version 2 0 january 2004",
        "licensed to the <apache> software foundation asf under one or more contributor license agreements",
    ],
    "artistic-1": [
        "maintains some <semblance> of artistic control over the development of the package"
    ],
    "beerware": ["you can buy me a <beer> in return"],
    "bsd-2-clause": [
        rf"{_BSD_OPENING} (?:\S+ ){{20,90}}provided with the distribution this software is provided"
    ],
    "bsd-3-clause": [
        rf"{_BSD_OPENING} (?:\S+ ){{20,110}}to endorse or promote products"
    ],
    "bsd-4-clause": [
        rf"{_BSD_OPENING} (?:\S+ ){{20,90}}all advertising materials (?:\S+ ){{5,70}}to endorse or promote products"
        " derived"
    ],
    "bsl-1": [
        "to any person or <organization> obtaining a copy of the software and accompanying documentation"
    ],
    "cc0": [
        "<affirmer> hereby overtly fully permanently irrevocably and unconditionally waives"
    ],
    "commons-clause": [
        "the license does not grant to you the right to <sell> the software"
    ],
    "epl": [
        "the <accompanying> program is provided under the terms of this eclipse public license"
    ],
    "fsfap": [
        "copying and distribution of this file with or without modification are permitted in any <medium>"
    ],
    "gfdl": [
        "with no <invariant> sections no front cover texts and no back cover texts"
    ],
    "gpl-2": ["<gnu> general public license version 2 june 1991"],
    "gpl-3": [
        "<gnu> general public license version 3 29 june 2007",
        "gnu general public license is a free <copyleft>",
    ],
    "hpnd": [
        "not be used in advertising or <publicity> pertaining to distribution of the software"
    ],
    "isc": [
        "distribute this software for any purpose with or without <fee> is hereby granted provided that"
    ],
    "json": ["the software shall be used for good not <evil>"],
    "lgpl-2.1": ["gnu <lesser> general public license version 2 1 february 1999"],
    "lgpl-3": [
        "this version of the gnu <lesser> general public license incorporates the terms and conditions"
    ],
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software"
    ],
    "mpl-2": ["if a copy of the <mpl> was not distributed with this file"],
    "ms-pl": [
        "this license <governs> use of the accompanying software if you use the software you accept"
    ],
    "ncsa": ["to <deal> with the software without restriction"],
    "ofl": ["to <stimulate> worldwide development of collaborative font projects"],
    "openssl": ["developed by the <openssl> project for use in the openssl toolkit"],
    "postgresql": [
        "for any purpose without <fee> and without a written agreement is hereby granted"
    ],
    "python-2": ["this license agreement is between the <python> software foundation"],
    "unlicense": [
        "this is free and <unencumbered> software released into the public domain"
    ],
    "x11": ["the name of the x <consortium> shall not be used in advertising"],
    "zlib": ["the origin of this software must not be <misrepresented>"],
}

# Versioned licences as (name patterns, versions). A name without a version gets the unversioned label.
VERSIONED_NAMES = {
    "afl": (["<academic> free licen[sc]e"], ["1.1", "1.2", "2", "2.1", "3"]),
    "agpl": (
        ["(?:gnu )?<affero> (?:general public licen[sc]e|gpl)", "(?:gnu )?<agpl>"],
        ["1", "3"],
    ),
    "apache": (
        [
            "<apache> (?:software |public )?licen[sc]e",
            "<apache> org licenses(?: license)?",
        ],
        ["1", "1.1", "2"],
    ),
    "apsl": (["<apple> public source licen[sc]e", "<apsl>"], ["1", "1.1", "1.2", "2"]),
    "artistic": (
        [
            "<artistic> license(?= (?:version |v ?)?[12]| or the)",
            "perl <artistic> license",
        ],
        ["1", "2"],
    ),
    "busl": (["<business> source licen[sc]e", "<busl>"], ["1.1"]),
    "cddl": (
        ["common <development> and distribution licen[sc]e", "<cddl>"],
        ["1", "1.1"],
    ),
    "cdla-permissive": (
        ["community data license agreement <permissive>", "<cdla> permissive"],
        ["1", "2"],
    ),
    "cdla-sharing": (
        ["community data license agreement <sharing>", "<cdla> sharing"],
        ["1"],
    ),
    "cecill": (
        ["<cecill>(?: free software)?(?: licen[sc]e)?(?: agreement)?"],
        ["1", "1.1", "2", "2.1"],
    ),
    "cpl": (["<common> public licen[sc]e"], ["1"]),
    "ecl": (["<educational> community licen[sc]e"], ["1", "2"]),
    "efl": (["<eiffel> forum licen[sc]e"], ["1", "2"]),
    "elastic": (["<elastic> licen[sc]e"], ["2"]),
    "epl": (["<eclipse> public licen[sc]e", "<eclipse> org legal epl"], ["1", "2"]),
    "eupl": (["<european> union public licen[sc]e", "<eupl>"], ["1", "1.1", "1.2"]),
    "gfdl": (
        ["(?:gnu )?free <documentation> licen[sc]e", "<gfdl>", "gnu <fdl>"],
        ["1.1", "1.2", "1.3"],
    ),
    "gpl": (
        [
            "(?:gnu )?<general> public licen[sc]e",
            "<gnu> public licen[sc]e",
            "(?:gnu )?<gpl>",
            "licence publique générale <gnu>",
            "licencia pública general (?:de )?<gnu>",
        ],
        ["1", "2", "3"],
    ),
    "lgpl": (
        [
            "(?:gnu )?<lesser|library> (?:general public licen[sc]e|gpl)",
            "(?:gnu )?<lgpl>",
        ],
        ["2", "2.1", "3"],
    ),
    "lppl": (["<latex> project public licen[sc]e", "<lppl>"], ["1.2", "1.3"]),
    "mpl": (["<mozilla> public licen[sc]e", "<mozilla> org mpl"], ["1", "1.1", "2"]),
    "mulan-psl": (["<mulan> (?:permissive software licen[sc]e|psl)"], ["1", "2"]),
    "npl": (["<netscape> public licen[sc]e"], ["1", "1.1"]),
    "odbl": (["open <database> licen[sc]e", "<odbl>"], ["1"]),
    "odc-by": (["open data <commons> attribution licen[sc]e", "<odc> by"], ["1"]),
    "ofl": (["(?:sil )?open <font> licen[sc]e", "sil <ofl>"], ["1", "1.1"]),
    "ogl": (["open <government> licen[sc]e"], ["1", "2", "3"]),
    "oldap": (["<openldap> public licen[sc]e"], ["2.8"]),
    "osl": (["open <software> licen[sc]e"], ["1", "2", "2.1", "3"]),
    "php": (["<php> licen[sc]e"], ["3", "3.01"]),
    "python": (["<python> software foundation licen[sc]e", "<psf> licen[sc]e"], ["2"]),
    "rpl": (["<reciprocal> public licen[sc]e"], ["1.1", "1.5"]),
    "sspl": (["<server> side public licen[sc]e", "<sspl>"], ["1"]),
    "upl": (["universal <permissive> licen[sc]e"], ["1"]),
    "zpl": (["<zope> public licen[sc]e"], ["1.1", "2", "2.1"]),
}

# Licences whose notices may include an "or any later version" clause.
OR_LATER_LICENSES = ("agpl", "gfdl", "gpl", "lgpl")

# Full-name pattern for each Creative Commons licence element.
CREATIVE_COMMONS_ELEMENTS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
CREATIVE_COMMONS_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))

NAMES = {
    "0bsd": [
        "<0bsd>",
        "zero clause <bsd>(?: licen[sc]e)?",
        "<bsd> zero clause(?: licen[sc]e)?",
    ],
    "beerware": ["<beerware>", "<beer> ware licen[sc]e"],
    "blueoak-1": ["blue <oak> model licen[sc]e", "<blueoak> 1 0 0"],
    "bsd": ["<bsd> (?:style |like )?licen[sc]ed?", _BSD_OPENING],
    "bsd-2-clause": [
        "<bsd> (?:2|two) clause",
        "(?:(?:2|two) clause|simplified) <bsd>(?: licen[sc]e)?",
        "<freebsd> license",
    ],
    "bsd-3-clause": [
        "<bsd> (?:3|three) clause",
        "(?:(?:3|three) clause|new|modified|revised) <bsd>(?: licen[sc]e)?",
    ],
    "bsd-4-clause": [
        "<bsd> (?:4|four) clause",
        "(?:(?:4|four) clause|original) <bsd>(?: licen[sc]e)?",
    ],
    "bsl-1": ["<boost> software licen[sc]e", "<bsl> 1 0", "<boost> org license 1 0"],
    "cc0": [
        "<cc0>",
        "creative <commons> (?:zero|cc0)",
        "(?:creativecommons org )?<publicdomain> zero",
    ],
    "cecill-b": ["<cecill> b"],
    "cecill-c": ["<cecill> c"],
    "commons-clause": ["<commons> clause licen[sc]e condition"],
    "curl": ["<curl> licen[sc]e"],
    "dl-de": ["<datenlizenz> deutschland"],
    "edl": ["<eclipse> distribution licen[sc]e"],
    "etalab": ["licence <ouverte>", "<etalab> 2 0"],
    "fal": ["free <art> licen[sc]e", "licence art <libre>"],
    "ftl": ["<freetype> (?:project )?licen[sc]e"],
    "hippocratic": ["<hippocratic> licen[sc]e"],
    "hpnd": ["<historical> permission notice and disclaimer", "<hpnd>"],
    "icu": ["<icu> licen[sc]e"],
    "ijg": ["independent <jpeg> group licen[sc]e"],
    "imagemagick": ["<imagemagick> licen[sc]e"],
    "ipl-1": ["<ibm> public licen[sc]e"],
    "isc": ["<isc> licen[sc]ed?", "licen[sc]e(?: identifier)? <isc>"],
    "json": ["the <json> licen[sc]e"],
    "libpng": ["<libpng> licen[sc]e"],
    "miros": ["<miros> licen[sc]e"],
    "mit": [
        "<mit|expat> (?:style |x11 )?licen[sc]ed?",
        "<license|licence|licencia>(?: identifier)? mit",
        "<licensed|released|distributed> under (?:the )?mit",
        "der mit <lizenz>",
        "<opensource> org licenses? mit",
    ],
    "mit-0": [
        "mit no <attribution>(?: licen[sc]e)?",
        "<license>(?: identifier)? mit 0",
    ],
    "ms-pl": ["<microsoft> public licen[sc]e", "<license>(?: identifier)? ms pl"],
    "ms-rl": ["<microsoft> reciprocal licen[sc]e", "<license>(?: identifier)? ms rl"],
    "nasa-1.3": ["<nasa> open source agreement"],
    "ncsa": ["(?:university of illinois )?<ncsa> (?:open source )?licen[sc]e"],
    "openrail": [
        "<openrail>",
        "open <rail> m licen[sc]e",
        "<responsible> ai licen[sc]e",
    ],
    "openssl": ["<openssl> licen[sc]e"],
    "opl": ["open <publication> licen[sc]e"],
    "pddl": ["public domain <dedication> and licen[sc]e", "odc <pddl>"],
    "polyform-noncommercial": ["<polyform> noncommercial"],
    "polyform-shield": ["<polyform> shield"],
    "polyform-small-business": ["<polyform> small business"],
    "postgresql": ["<postgresql> licen[sc]e"],
    "qpl-1": ["<q> public licen[sc]e", "<qpl> 1 0"],
    "ruby": ["<ruby> (?:s )?licen[sc]e", "same terms as <ruby>"],
    "artistic-1": ["same terms as <perl> itself"],
    "sleepycat": ["<sleepycat> (?:public )?licen[sc]e"],
    "spl-1": ["<sun> public licen[sc]e"],
    "unicode": ["<unicode> (?:inc )?licen[sc]e", "<unicode> dfs"],
    "unlicense": ["(?:the|identifier) <unlicense>", "<unlicense> org"],
    "vim": ["<vim> licen[sc]e"],
    "w3c": ["<w3c> (?:software|document) (?:and document )?(?:notice and )?licen[sc]e"],
    "wtfpl": ["<wtfpl>"],
    "x11": ["<x11> licen[sc]e"],
    "zlib": ["<zlib> (?:libpng )?licen[sc]e", "license identifier <zlib>"],
}

# Rights notices that do not name a specific licence.
NOTICES = {
    "all-rights-reserved": [
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous droits <réservés|reserves>",
        "todos los derechos <reservados>",
        "todos os direitos <reservados>",
        "tutti i diritti <riservati>",
        "alle rechten <voorbehouden>",
    ],
    "copyright": [
        "<copyright> (?:c |© ?)?(?:19|20)[0-9]{2}",
        "<©> (?:19|20)[0-9]{2}",
        "<urheberrechtlich> geschützt",
    ],
    "creative-commons": ["creative <commons>", "<creativecommons> org"],
    "no-redistribution": [
        "(?:may|must|shall) not be <reproduced|redistributed|republished|copied>",
        r"no part of this \S+ may be <reproduced>",
        r"<unauthorized|unauthorised> (?:copying|reproduction|distribution) (?:\S+ ){0,8}prohibited",
    ],
    "no-training": [
        "not be used (?:for|to) <train|training> (?:ai|machine learning|artificial intelligence|language models)",
        "text and data <mining> (?:rights )?(?:is |are )?(?:reserved|prohibited)",
    ],
    "non-commercial": [
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
        "for <noncommercial> (?:use|purposes) only",
        "not for <commercial> use",
        "for <research|educational|academic> (?:use|purposes) only",
    ],
    "proprietary": [
        "<proprietary> and confidential",
        "confidential and <proprietary>",
        "end user <license|licence> agreement",
        "unpublished <proprietary> source code",
    ],
    "public-domain": [
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public <domain>",
        "public <domain> (?:mark|dedication)",
        "<gemeinfrei>",
        "dans le <domaine> public",
        "(?:en el|de) <dominio> público",
    ],
}


def build_versioned_signatures() -> dict[str, list[str]]:
    """Build signatures for each unversioned name, and for each version by name, short ID and compact form ("GPLv3")."""
    signatures: dict[str, list[str]] = {}
    for label, (names, versions) in VERSIONED_NAMES.items():
        signatures[label] = names
        for version in versions:
            major, _, minor = version.partition(".")
            suffix = f" {minor}" if minor else "(?: 0)?"
            first, *rest = label.split("-")
            patterns = [f"{name}{_FSF_CLAUSE} ~{major}{suffix}" for name in names]
            patterns += [
                f"version {major}{suffix} of the {names[0]}",
                " ".join([f"<{first}>", *rest, major, minor or "0"]),
            ]
            if label in OR_LATER_LICENSES:
                patterns.append(f"(?:gnu )?<{label}v{major}|{label}{major}>{suffix}")
                signatures[f"{label}-{version}-or-later"] = [
                    pattern + _OR_LATER for pattern in patterns
                ]
            signatures[f"{label}-{version}"] = patterns
    return signatures


def build_creative_commons_signatures() -> dict[str, list[str]]:
    """Build signatures for each Creative Commons licence by abbreviation, URL and full name."""
    return {
        "-".join(["cc", "by", *elements]): [
            " ".join(["<cc> by", *elements]),
            " ".join(["<creativecommons> org licenses by", *elements]),
            " ".join(
                [
                    "creative <commons> attribution",
                    *(CREATIVE_COMMONS_ELEMENTS[name] for name in elements),
                ]
            ),
        ]
        for elements in CREATIVE_COMMONS_VARIANTS
    }
