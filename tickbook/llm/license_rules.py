"""License signatures: regular expressions over lower-cased words joined by single spaces.

``LICENSES`` names each license and how texts write it.  ``FORMS`` are the
phrases that carry a name (a grant, a file note); every license has a rule for
every form.  ``IDENTIFIERS`` are the SPDX identifiers, as they stand in tags and
after the surer forms; ``SHORT_NAMES`` are abbreviations such as GPLv3.
``TEXTS`` are sentences of the license texts themselves.
"""

#: label: (word that any mention holds, expression of the name)
LICENSES = {
    "0bsd": ("0bsd", r"0bsd|zero clause bsd"),
    "afl-3.0": ("academic", r"academic free license(?: (?:version|v))? 3 0"),
    "agpl-1.0": ("affero", r"affero general public license (?:version |v)1(?: 0)?"),
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public license(?:(?: version| v)? ?3(?: 0)?)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license(?: version| v)? 1 1"),
    "apache-2.0": ("apache", r"apache (?:software )?license(?:(?: version| v)? 2(?: 0)?)?|apache 2 0"),
    "artistic-1.0": ("artistic", r"artistic license(?: version| v)? 1 0"),
    "artistic-2.0": ("artistic", r"artistic license(?:(?: version| v)? 2 0)?"),
    "bsd-2-clause": ("bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:new|modified|revised|3 clause|three clause) bsd license|bsd 3 clause(?: license)?"),
    "bsd-4-clause": ("bsd", r"(?:original|4 clause|four clause) bsd license|bsd 4 clause(?: license)?"),
    "bsd": ("bsd", r"bsd(?: style)? license"),
    "bsl-1.0": ("boost", r"boost software license(?:(?: version| v)? 1 0)?"),
    "busl-1.1": ("business", r"business source license(?: 1 1)?"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cc-by-3.0": ("cc", r"cc by 3 0"),
    "cc-by-4.0": ("cc", r"cc by(?: 4 0)?"),
    "cc-by-sa-3.0": ("cc", r"cc by sa 3 0"),
    "cc-by-sa-4.0": ("cc", r"cc by sa(?: 4 0)?"),
    "cc-by-nc-4.0": ("cc", r"cc by nc(?: 4 0)?"),
    "cc-by-nd-4.0": ("cc", r"cc by nd(?: 4 0)?"),
    "cc-by-nc-sa-4.0": ("cc", r"cc by nc sa(?: 4 0)?"),
    "cc-by-nc-nd-4.0": ("cc", r"cc by nc nd(?: 4 0)?"),
    "creative-commons": ("creative", r"creative commons(?: [a-z]+){0,6} license"),
    "cddl-1.0": ("cddl", r"cddl(?: 1 0)?"),
    "cecill-2.1": ("cecill", r"cecill(?: 2 1)?"),
    "cpl-1.0": ("common", r"common public license(?: 1 0)?"),
    "ecl-2.0": ("educational", r"educational community license(?: 2 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public license (?:version |v ?)?1 0"),
    "epl-2.0": ("eclipse", r"eclipse public license(?: (?:version |v ?)?2 0)?"),
    "eupl-1.2": ("eupl", r"eupl(?: 1 2)?"),
    "gfdl-1.3": ("documentation", r"(?:gnu )?free documentation license(?: (?:version )?1 3)?"),
    "gpl-2.0": ("general", r"(?<!lesser )(?<!affero )general public license(?: version| v) ?2(?: 0)?"),
    "gpl-3.0": ("general", r"(?<!lesser )(?<!affero )general public license(?: version| v) ?3(?: 0)?"),
    "isc": ("isc", r"isc license"),
    "lgpl-2.1": ("lesser", r"lesser general public license (?:version |v)?2 1"),
    "lgpl-3.0": ("lesser", r"lesser general public license(?: (?:version |v)?3(?: 0)?)?"),
    "lppl-1.3c": ("latex", r"latex project public license"),
    "mit": ("mit", r"mit license"),
    "mit-0": ("mit", r"mit no attribution|mit 0"),
    "mpl-1.1": ("mozilla", r"mozilla public license (?:version |v ?)?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?: (?:version |v ?)?2 0)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa open source license"),
    "odbl-1.0": ("odbl", r"odbl(?: 1 0)?"),
    "ofl-1.1": ("sil", r"sil open font license(?: (?:version )?1 1)?"),
    "osl-3.0": ("open", r"open software license(?: (?:version |v ?)?3 0)?"),
    "php-3.01": ("php", r"php license(?: (?:version )?3 01)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "psf-2.0": ("python", r"python software foundation license(?: version 2)?"),
    "qpl-1.0": ("q", r"q public license(?: version 1 0)?"),
    "sspl-1.0": ("server", r"server side public license(?: v ?1)?"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1.0": ("universal", r"universal permissive license(?: v ?1 0)?"),
    "vim": ("vim", r"vim license"),
    "w3c": ("w3c", r"w3c software(?: notice and)? license"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "x11": ("x11", r"x11 license"),
    "zlib": ("zlib", r"zlib license"),
    "zpl-2.1": ("zope", r"zope public license(?: (?:version )?2 1)?"),
}

#: (confidence, text before the name, text after it), from the surest down
FORMS = (
    (0.95, r"(?:licensed|released|distributed|published|available)(?: to you)? under (?:the )?(?:terms of (?:the )?)?"
           r"(?:gnu )?", r""),
    (0.9, r"(?:subject to|governed by|under) the (?:terms of the )?(?:gnu )?", r""),
    (0.85, r"license ", r""),
    (0.7, r"", r""),
)

_LATER = r"(?: only| or later)?"
#: label: expression of the SPDX identifier
IDENTIFIERS = {label: label.replace("-", " ").replace(".", " ") + _LATER for label in LICENSES
               if label not in ("bsd", "creative-commons")}
IDENTIFIERS |= {"gpl-1.0": r"gpl 1 0" + _LATER, "lgpl-2.0": r"lgpl 2 0" + _LATER}
#: What may stand between a tag and a further identifier in it, such as "MIT OR "
TAG = r"spdx license identifier "
TAG_PARTS = rf"(?:(?:{'|'.join(IDENTIFIERS.values())})(?: with [a-z0-9 ]{{1,60}}?exception(?: [0-9]+)*)? (?:or|and) )+"

#: (label, words of which any mention holds one, expression, whether it is clear without a form)
SHORT_NAMES = tuple(
    (f"{name}-{version}", (name, f"{name}v{version[0]}", f"{name}{version[0]}"),
     rf"{name} ?(?:version |v ?)?{version[0]}" + (r"(?: 0)?" if version[2] == "0" else f" {version[2]}") + _LATER, True)
    for name, version in (("gpl", "1.0"), ("gpl", "2.0"), ("gpl", "3.0"), ("lgpl", "2.0"), ("lgpl", "2.1"), ("lgpl", "3.0"),
                          ("agpl", "3.0"), ("mpl", "1.1"), ("mpl", "2.0"))
) + tuple((name, (name,), name, False) for name in ("gpl", "lgpl", "agpl", "mpl", "bsd"))

#: (label, word that the sentence holds, expression)
TEXTS = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license.{0,200}apache org licenses"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl-3.0", "redistribute", r"redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", r"this software is provided as is without any express or implied warranty"),
    ("bsl-1.0", "boost", r"distributed under the boost software license"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
)
