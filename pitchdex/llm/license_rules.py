"""Detection rules for licenses and rights notices, in priority order.

Patterns match whole words in normalized text: lowercase, single-spaced and without punctuation.
For example, `GPL-2.0` becomes `gpl 2 0`, and line breaks or comment markers within a notice are
ignored. Each row is `label | keyword | pattern`, where the keyword is a substring of every match.
Labels are lowercase SPDX identifiers, or the license family name if the version is unknown.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. When matches overlap, the higher `priority` (1 to 100) takes precedence."""

    label: str
    keyword: str
    pattern: str
    priority: int


# Label for known false positives. They suppress overlapping matches but are not reported.
NO_LICENSE = "none"

# Uppercase macros expanded in patterns. V matches a version prefix, and GAP skips up to 12 words.
_PATTERN_MACROS = {
    "LIC": "licen[sc]e",
    "V": "(?: version| ver| v|v)? ?",
    "GAP": "(?: [^ ]++){0,12}?",
    "UNDER": "(?:licen[sc]ed|released|distributed|available|published) under(?: the terms of)?"
    "(?: the| an?)?",
    "LATER": "(?: of the licen[sc]e)? or(?: at your option)?(?: any)? (?:later|newer|higher)",
    "FSF": "(?: as published by the free software foundation)?(?: either)?",
    "GPL": "general public licen[sc]e",
    "CC": "creative commons attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}

_FALSE_POSITIVES = """
none | not | not UNDER (?:gnu )?(?:GPL|[al]?gpl|mit|apache|bsd|creative commons)(?: LIC)?
none | longer | no longer UNDER (?:gnu )?(?:GPL|[al]?gpl|mit|apache|bsd)(?: LIC)?
none | public domain | (?:not|never|no longer)(?: yet)? (?:in|part of) the public domain
none | mit licen | mit LIC (?:plates?|office)
none | copyright | copyright (?:act|law|office|treaty)(?: of)? [12][0-9]{3}
"""

_SPDX_TAGS = """
agpl-3.0-or-later | spdx | spdx LIC identifier agpl 3 0 or later
agpl-3.0 | spdx | spdx LIC identifier agpl 3 0(?: only)?
lgpl-3.0-or-later | spdx | spdx LIC identifier lgpl 3 0 or later
lgpl-3.0 | spdx | spdx LIC identifier lgpl 3 0(?: only)?
lgpl-2.1-or-later | spdx | spdx LIC identifier lgpl 2 1 or later
lgpl-2.1 | spdx | spdx LIC identifier lgpl 2 1(?: only)?
gpl-3.0-or-later | spdx | spdx LIC identifier gpl 3 0 or later
gpl-3.0 | spdx | spdx LIC identifier gpl 3 0(?: only)?
gpl-2.0-or-later | spdx | spdx LIC identifier gpl 2 0 or later
gpl-2.0 | spdx | spdx LIC identifier gpl 2 0(?: only)?
apache-2.0 | spdx | spdx LIC identifier apache 2 0
mit-0 | spdx | spdx LIC identifier mit 0
mit | spdx | spdx LIC identifier mit
bsd-2-clause | spdx | spdx LIC identifier bsd 2 clause
bsd-3-clause | spdx | spdx LIC identifier bsd 3 clause
isc | spdx | spdx LIC identifier isc
mpl-2.0 | spdx | spdx LIC identifier mpl 2 0
bsl-1.0 | spdx | spdx LIC identifier bsl 1 0
zlib | spdx | spdx LIC identifier zlib
x11 | spdx | spdx LIC identifier x11
ncsa | spdx | spdx LIC identifier ncsa
postgresql | spdx | spdx LIC identifier postgresql
unlicense | spdx | spdx LIC identifier unlicense
"""

_LICENSE_URLS = """
cc-by-nc-nd | creativecommons | creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org (?:publicdomain mark|licenses publicdomain)
agpl-3.0 | gnu org | gnu org licenses agpl(?: 3 0)?
lgpl-3.0 | gnu org | gnu org licenses lgpl 3 0
lgpl-2.1 | gnu org | gnu org licenses(?: old licenses)? lgpl 2 1
lgpl | gnu org | gnu org (?:licenses lgpl|copyleft lesser)
gpl-3.0 | gnu org | gnu org licenses gpl 3 0
gpl-2.0 | gnu org | gnu org licenses(?: old licenses)? gpl 2 0
gpl | gnu org | gnu org (?:licenses|copyleft) gpl
gfdl | gnu org | gnu org (?:licenses|copyleft) fdl
apache-2.0 | apache | apache org licenses license 2 0
apache-1.1 | apache | apache org licenses license 1 1
mit | opensource org | opensource org licenses? mit
mit | mit licen | mit license org
bsd-3-clause | opensource org | opensource org licenses? bsd 3 clause
bsd-2-clause | opensource org | opensource org licenses? bsd (?:2 clause|license)
isc | opensource org | opensource org licenses? isc
mpl-2.0 | mozilla | mozilla org(?: en us)? mpl 2 0
mpl-1.1 | mozilla | mozilla org(?: en us)? mpl(?: mpl)? 1 1
epl-2.0 | eclipse | eclipse org legal epl (?:2 0|v20)
epl-1.0 | eclipse | eclipse org legal epl v10
bsl-1.0 | boost | boost org license 1 0
ofl-1.1 | sil org | scripts sil org ofl
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
ogl-uk | nationalarchives | nationalarchives gov uk doc open government licence
lppl | latex project | latex project org lppl
unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl net
"""

_LICENSE_TEXTS = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy
mit | permission notice | this permission notice shall be included in all copies or substantial
bsl-1.0 | hereby granted | hereby granted free of charge to any person or organization obtaining
ofl-1.1 | font software | permission is hereby granted free of chargeGAP a copy of the font software
isc | without fee | distribute this software for any purpose with or without fee is hereby granted
hpnd | without fee | and its documentation for any purpose and without fee is hereby granted
postgresql | without fee | for any purpose without fee and without a written agreement is hereby
bsd | binary forms | redistribution and use in source and binary forms with or without modification
bsd-3-clause | to endorse | neither the name ofGAP nor the names ofGAP may be used to endorse
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this
zlib | misrepresented | the origin of this software must not be misrepresented
apache-2.0 | apache | licensed to the apache software foundation(?: asf)? under one or more
apache-2.0 | apache | apache LICV2 0 the LIC you may not use this file except in compliance
mpl-2.0 | mozilla | source code form is subject to the terms of the mozilla public LICV2 0
mpl-1.1 | mozilla | contents of this file are subject to the mozilla public LICV1 1
unlicense | unencumbered | free and unencumbered software released into the public domain
cc0-1.0 | neighbo | waived all copyright and related or neighbou?ring rights
beerware | a beer | you can buy me a beer in return
json | not evil | the software shall be used for good not evil
fsfap | without royalty | with or without modification are permitted in any medium without royalty
fsful | unlimited permission | gives unlimited permission to copy distribute and modify it
blessing | blessing | in place of a legal notice here is a blessing
gfdl | invariant sections | with no invariant sections no front cover texts
us-government | government | work of the (?:united states|u s|us)(?: federal)? government
no-ai-training | train | (?:may|must|shall) not be used (?:to train|for training)GAP (?:ai|models?)
no-ai-training | training | (?:ai|machine learning) training is (?:prohibited|forbidden)
no-ai-training | data mining | (?:reserved including(?: those| rights)? for|no) text and data mining
reserved | no part of | no part of this [^ ]++ may be (?:reproduced|copied|distributed)
reserved | rewritten | may not be published broadcast rewritten or redistributed
reserved | permission | (?:may|must) not be (?:reproduced|copied)GAP withoutGAP permission
proprietary | unauthori | unauthori[sz]ed (?:copying|reproduction|distribution)GAP prohibited
proprietary | confidential | proprietary and confidential|confidential and proprietary
proprietary | trade secret | contains(?: valuable)? trade secrets
non-commercial | commercial | for(?: your)?(?: personal)?(?: and)? NC (?:use|purposes) only
non-commercial | commercial | commercial use is(?: strictly)? (?:prohibited|not permitted|forbidden)
research-only | research | for(?: academic)? research(?: and educational)? (?:use|purposes) only
"""

_VERSIONED_NAMES = """
agpl-3.0-or-later | affero | (?:gnu )?affero GPLFSFV3(?: 0)?LATER
agpl-3.0-or-later | gpl | (?:gnu )?agplV3(?: 0)?LATER
agpl-3.0 | affero | (?:gnu )?affero (?:GPL|gpl)FSFV3(?: 0)?
agpl-3.0 | gpl | (?:gnu )?agplV3(?: 0)?
agpl-1.0 | affero | affero GPLV1(?: 0)?
lgpl-3.0-or-later | lesser | (?:gnu )?lesser GPLFSFV3(?: 0)?LATER
lgpl-3.0-or-later | gpl | (?:gnu )?lgplV3(?: 0)?LATER
lgpl-3.0 | lesser | (?:gnu )?lesser (?:GPL|gpl)FSFV3(?: 0)?
lgpl-3.0 | gpl | (?:gnu )?lgplV3(?: 0)?
lgpl-2.1-or-later | lesser | (?:gnu )?lesser GPLFSFV2 1LATER
lgpl-2.1-or-later | gpl | (?:gnu )?lgplV2 1LATER
lgpl-2.1 | lesser | (?:gnu )?lesser (?:GPL|gpl)FSFV2 1
lgpl-2.1 | gpl | (?:gnu )?lgplV2 1
lgpl-2.0 | general public | (?:gnu )?(?:library|lesser) GPLFSFV2(?! 1 )(?: 0)?(?:LATER)?
lgpl-2.0 | gpl | (?:gnu )?lgplV2(?: 0)?
gpl-3.0-or-later | general public | (?:gnu )?GPLFSFV3(?: 0)?LATER
gpl-3.0-or-later | gpl | (?:gnu )?gplV3(?: 0)?LATER
gpl-3.0 | general public | (?:gnu )?GPL(?: gpl)?FSFV3(?: 0)?
gpl-3.0 | general public | version 3 of the gnu GPL
gpl-3.0 | gpl | (?:gnu )?gplV3(?: 0)?
gpl-2.0-or-later | general public | (?:gnu )?GPLFSFV2(?: 0)?LATER
gpl-2.0-or-later | gpl | (?:gnu )?gplV2(?: 0)?LATER
gpl-2.0 | general public | (?:gnu )?GPL(?: gpl)?FSFV2(?: 0)?
gpl-2.0 | general public | version 2 of the gnu GPL
gpl-2.0 | gpl | (?:gnu )?gplV2(?: 0)?
gpl-1.0 | general public | (?:gnu )?GPLFSFV1(?: 0)?
gfdl-1.3 | free documentation | (?:gnu )?free documentation LICV1 3
gfdl-1.3 | fdl | g?fdlV1 3
gfdl-1.2 | free documentation | (?:gnu )?free documentation LICV1 2
gfdl-1.2 | fdl | g?fdlV1 2
gfdl-1.1 | free documentation | (?:gnu )?free documentation LICV1 1
apache-2.0 | apache | apache(?: software)? LICV2(?: 0)?
apache-2.0 | apache | apacheV2(?: 0)? LIC
apache-2.0 | apache | (?:UNDER|LIC) apacheV2(?: 0)?
apache-1.1 | apache | apache(?: software)? LICV1 1
apache-1.0 | apache | apache(?: software)? LICV1 0
bsd-4-clause | bsd | bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LIC
bsd-3-clause-clear | bsd | bsd 3 clause clear|clear bsd LIC
bsd-3-clause | bsd | bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause | bsd | (?:new|modified|revised) bsd LIC
bsd-2-clause | bsd | bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause | bsd | (?:simplified bsd|freebsd) LIC
0bsd | bsd | 0bsd|bsd zero clause|zero clause bsd
mit-0 | no attribution | mit no attribution(?: LIC)?
mpl-2.0 | mozilla | mozilla public LIC(?: mpl)?V2(?: 0)?
mpl-2.0 | mpl 2 | mpl 2 0
mpl-1.1 | mozilla | mozilla public LIC(?: mpl)?V1 1
mpl-1.1 | mpl 1 | mpl 1 1
mpl-1.0 | mozilla | mozilla public LICV1 0
epl-2.0 | eclipse | eclipse public LIC(?: epl)?V2(?: 0)?
epl-2.0 | epl 2 | epl 2 0
epl-1.0 | eclipse | eclipse public LIC(?: epl)?V1(?: 0)?
epl-1.0 | epl 1 | epl 1 0
cddl-1.1 | cddl | cddlV1 1
cddl-1.0 | cddl | cddlV1 0
cddl-1.0 | common development | common development and distribution LICV1 0
eupl-1.2 | eupl | euplV1 2
eupl-1.2 | union public | european union public LICV1 2
eupl-1.1 | eupl | euplV1 1
eupl-1.1 | union public | european union public LICV1 1
artistic-2.0 | artistic | artistic(?: LIC)?V2 0
artistic-1.0 | artistic | artistic(?: LIC)?V1 0
afl-3.0 | academic free | academic free LIC(?: afl)?V3(?: 0)?
afl-2.1 | academic free | academic free LIC(?: afl)?V2 1
osl-3.0 | open software | open software LIC(?: osl)?V3(?: 0)?
osl-2.1 | open software | open software LIC(?: osl)?V2 1
ecl-2.0 | educational community | educational community LICV2(?: 0)?
cecill-2.1 | cecill | cecill(?: LIC)?V2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
lppl-1.3c | latex project | latex project public LIC(?: either)?V1 3c?
ofl-1.1 | open font | (?:sil )?open font LIC(?: ofl)?V1 1
php-3.01 | php licen | php LICV3 01|version 3 01 of the php LIC
zpl-2.1 | zope | zope public LIC(?: zpl)?V2 1
apsl-2.0 | apple public | apple public source LICV2(?: 0)?
mulanpsl-2.0 | mulan | mulan ?(?:psl|permissive software LIC)V2(?: 0)?
elastic-2.0 | elastic | elastic LICV2(?: 0)?
busl-1.1 | busl | buslV1 1
busl-1.1 | business source | business source LIC(?:V1 1)?
ogl-uk-3.0 | open government | open government LICV3(?: 0)?
ogl-canada-2.0 | open government | open government LIC canada
cc-by-nc-nd | cc by | cc by (?:nc nd|nd nc)
cc-by-nc-nd | creative commons | CC NC ND
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-sa | creative commons | CC NC SA
cc-by-nc | cc by | cc by nc
cc-by-nc | creative commons | CC NC
cc-by-nd | cc by | cc by nd
cc-by-nd | creative commons | CC ND
cc-by-sa | cc by | cc by sa
cc-by-sa | creative commons | CC SA
cc-by | cc by | cc by [1-4] [05]
cc-by-nc-nd | namensnennung | namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa | namensnennung | namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc | namensnennung | namensnennung nicht ?kommerziell
cc-by-nd | namensnennung | namensnennung keine bearbeitung(?:en)?
cc-by-sa | namensnennung | namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd | commerciale | attribution pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa | commerciale | attribution pas d(?: |’)utilisation commerciale partage dans les mêmes
cc-by-nc | commerciale | attribution pas d(?: |’)utilisation commerciale
cc-by-nd | pas de modification | attribution pas de modification
cc-by-sa | attribution partage | attribution partage dans les mêmes conditions
cc-by-nc-nd | comercial | (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa | comercial | (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc | comercial | (?:atribución|reconocimiento) no ?comercial
cc-by-nd | derivada | (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa | compartir | (?:atribución|reconocimiento) compartir ?igual
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 | creative commons | creative commons zero
"""

_LICENSE_NAMES = """
agpl | affero | (?:gnu )?affero (?:GPL|gpl)
agpl | gpl | (?:gnu )?agpl
lgpl | general public | (?:gnu )?(?:lesser|library) GPL
lgpl | gpl | (?:gnu )?(?:lgpl|lesser gpl)
gpl | general public | gnu GPL
gpl | gpl | (?:gnu|UNDER) gpl|gpl LICd?
gfdl | free documentation | (?:gnu )?free documentation LIC
gfdl | fdl | gfdl|gnu fdl
mit | mit licen | mit LICd?
mit | under | UNDER mit
mit | expat | expat LIC
mit | mit lizenz | mit lizenz (?:lizenziert|veröffentlicht)|unter der mit lizenz
mit | licenc | (?:sous licence|bajo(?: la)? licencia) mit
x11 | x11 | (?:mit )?x11 LIC
apache | apache | apache(?: software)? LICd?
bsd | bsd | bsd(?: style| like)? LICd?|UNDER bsd
isc | isc licen | isc LICd?
zlib | zlib | zlib(?: libpng)? LIC
mpl | mozilla | mozilla public LIC
npl | netscape | netscape public LIC
epl | eclipse | eclipse public LIC
bsd-3-clause | eclipse | eclipse distribution LIC
cpl-1.0 | common public | common public LIC
cpal-1.0 | common public | common public attribution LIC
ipl-1.0 | ibm public | ibm public LIC
cddl | common development | common development and distribution LIC
eupl | union public | european union public LIC
eupl | eupl | UNDER eupl
artistic | artistic | (?:perl|UNDER) artistic LIC
artistic-1.0-perl | perl itself | under the same terms as perl itself
afl | academic free | academic free LIC
osl | open software | open software LIC
cecill | cecill | cecill LIC|LIC cecill
lppl | latex project | latex project public LIC
ofl | open font | (?:sil )?open font LIC
bsl-1.0 | boost | boost software LIC
ms-pl | microsoft | microsoft public LIC
ms-rl | microsoft | microsoft reciprocal LIC
psf-2.0 | python | python software foundation LIC
postgresql | postgresql | postgresql LIC
openssl | openssl | openssl LIC
ruby | ruby | ruby(?: s)? LIC
vim | vim licen | vim LIC
ncsa | ncsa | ncsa open source LIC
upl-1.0 | universal permissive | universal permissive LIC
qpl-1.0 | q public | q public LIC
sleepycat | sleepycat | sleepycat(?: public)? LIC
w3c | w3c | w3c (?:software|document)(?: and document)?(?: notice and)? LIC
unicode | unicode | unicode(?: inc)? LIC
blueoak-1.0.0 | blue oak | blue oak model LIC
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
beerware | beer | beer ?ware LIC
hippocratic | hippocratic | hippocratic LIC
sspl-1.0 | server side | server side public LIC
commons-clause | commons clause | commons clause
polyform-noncommercial | polyform | polyform NC
polyform-shield | polyform | polyform shield
polyform-small-business | polyform | polyform small business
fsl | functional source | functional source LIC
cern-ohl | cern o | cern ohl|cern open hardware LIC
odbl-1.0 | open database | open database LIC
odbl-1.0 | odbl | odbl
odc-by-1.0 | open data commons | open data commons attribution LIC
pddl-1.0 | public domain | public domain dedication (?:and )?LIC
cdla-permissive | permissive | (?:cdla|community data LIC agreement) permissive
cdla-sharing | sharing | (?:cdla|community data LIC agreement) sharing
ogl | open government | open government LIC
etalab-2.0 | licence ouverte | licence ouverte
dl-de | datenlizenz | datenlizenz deutschland
free-art | art li | free art LIC|licence art libre
openrail | rail | open ?rail m|bigscience rail LIC
cc-by | creative commons | CC
creative-commons | creative commons | creative commons LICd?|(?:UNDER|licence) creative commons
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | public domain | (?:work|file|code|text|image) is in the public domain
public-domain | gemeinfrei | ist gemeinfrei
proprietary | end user | end user LIC agreement
reserved | alle rechte | alle rechte vorbehalten
reserved | tous droits | tous droits r(?:é|e|É)serv(?:é|e|É)s
reserved | derechos | todos los derechos reservados|reservados todos los derechos
reserved | direitos | todos os direitos reservados
reserved | diritti | tutti i diritti(?: sono)? riservati
reserved | alle rechte | alle rechten voorbehouden
reserved | prawa | wszelkie prawa zastrzeżone
reserved | права | (?:В|в)се права защищены
"""

_MENTIONS = """
cc-by | cc by | cc by
gpl | general public | general public license
reserved | rights reserved | all rights reserved
"""

_HINTS = """
gpl | general public | general public licence
creative-commons | rights reserved | some rights reserved
copyright | copyright | copyright(?: c| ©)? ?[12][0-9]{3}
copyright | © | © ?[12][0-9]{3}
"""


def _parse_rules(table: str, priority: int) -> tuple[LicenseRule, ...]:
    rows = (line.split(" | ") for line in table.strip().splitlines())
    macro_regex = "|".join(_PATTERN_MACROS)
    return tuple(
        LicenseRule(
            label,
            keyword,
            re.sub(macro_regex, lambda m: _PATTERN_MACROS[m[0]], pattern),
            priority,
        )
        for label, keyword, pattern in rows
    )


# Generic phrases for the three main categories: CC BY, GPL and all rights reserved.
MENTION_RULES = _parse_rules(_MENTIONS, 40)
RULES = (
    *_parse_rules(_FALSE_POSITIVES, 100),
    *_parse_rules(_SPDX_TAGS, 99),
    *_parse_rules(_LICENSE_URLS, 95),
    *_parse_rules(_LICENSE_TEXTS, 90),
    *_parse_rules(_VERSIONED_NAMES, 80),
    *_parse_rules(_LICENSE_NAMES, 65),
    *MENTION_RULES,
    *_parse_rules(_HINTS, 30),
)
