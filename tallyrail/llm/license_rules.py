"""Detection rules for licences and other rights statements, from highest to lowest confidence.

Each table row has a label, keywords (at least one must appear in the text) and a regular
expression. Patterns match whole words in lowercase, single-spaced text with punctuation
removed, so "Apache-2.0" becomes "apache 2 0". Uppercase tokens are macros from ``_PATTERN_MACROS``.
Labels are lowercase SPDX identifiers where the wording identifies one, otherwise a licence family.
A rule with the label ``-`` only suppresses other matches.
"""

from __future__ import annotations

import re
from typing import NamedTuple

MAX_PRIORITY = 100

_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "UNDER": "under (?:the terms of )?(?:the |an? )?",
    "V": "(?:version |ver |v ?)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "PAGE": "(?:[^ ]+ ){0,120}?",
    "GPL": "general public licen[sc]e",
    "PUBLISHED": "as published by the free software foundation (?:either )?version",
    "LATER": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "CC": "(?:cc by|creative commons attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
    "TAG": "spdx licen[sc]e identifier",
    "BSD": "redistribution and use in source and binary forms",
}


class Rule(NamedTuple):
    """A detection rule with all macros in its pattern expanded."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(priority: int, table: str) -> list[Rule]:
    """Parse each line of a table into a rule with the given priority."""
    rules = []
    for label, keywords, pattern in (
        line.split(maxsplit=2) for line in table.strip().splitlines()
    ):
        expanded = re.sub("[A-Z]+", lambda match: _PATTERN_MACROS[match[0]], pattern)
        rules.append(
            Rule(
                None if label == "-" else label,
                priority,
                tuple(keywords.split(",")),
                expanded,
            )
        )
    return rules


BASE_PHRASE_RULES = parse_rules(
    40,
    """
cc-by                   cc              cc by
gpl                     general         general public license
reserved                reserved        all rights reserved
""",
)

_SPDX_TAG_RULES = parse_rules(
    100,
    """
mit                     spdx            TAG mit
mit-0                   spdx            TAG mit 0
apache-2.0              spdx            TAG apache 2 0
bsd-2-clause            spdx            TAG bsd 2 clause
bsd-3-clause            spdx            TAG bsd 3 clause
isc                     spdx            TAG isc
zlib                    spdx            TAG zlib
unlicense               spdx            TAG unlicense
bsl-1.0                 spdx            TAG bsl 1 0
mpl-2.0                 spdx            TAG mpl 2 0
epl-2.0                 spdx            TAG epl 2 0
gpl-2.0                 spdx            TAG gpl 2 0
gpl-2.0-or-later        spdx            TAG gpl 2 0 or later
gpl-3.0                 spdx            TAG gpl 3 0
gpl-3.0-or-later        spdx            TAG gpl 3 0 or later
lgpl-2.1                spdx            TAG lgpl 2 1
lgpl-2.1-or-later       spdx            TAG lgpl 2 1 or later
lgpl-3.0                spdx            TAG lgpl 3 0
lgpl-3.0-or-later       spdx            TAG lgpl 3 0 or later
agpl-3.0                spdx            TAG agpl 3 0
agpl-3.0-or-later       spdx            TAG agpl 3 0 or later
cc0-1.0                 spdx            TAG cc0 1 0
postgresql              spdx            TAG postgresql
x11                     spdx            TAG x11
""",
)

_NEGATION_RULES = parse_rules(
    95,
    """
-                       under           (?:not|never|no longer) (?:licen[sc]ed|released|available) UNDER[^ ]+ [^ ]+
-                       covered         not covered by (?:the |an? )?[^ ]+ [^ ]+
-                       compatible      compatible with (?:the )?[^ ]+ [^ ]+
-                       incompatible    incompatible with (?:the )?[^ ]+ [^ ]+
-                       domain          (?:not|never|no longer) (?:yet )?(?:in )?(?:the )?public domain
""",
)

_URL_RULES = parse_rules(
    90,
    """
apache-2.0              apache          apache org licenses license 2 0
mit                     opensource      opensource org licenses? mit
mit                     choosealicense  choosealicense com licenses mit
bsd-2-clause            opensource      opensource org licenses? bsd 2 clause
bsd-3-clause            opensource      opensource org licenses? bsd 3 clause
isc                     opensource      opensource org licenses? isc
gpl-2.0                 gnu             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0                 gnu             gnu org licenses gpl 3 0
lgpl-2.1                gnu             gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0                gnu             gnu org licenses lgpl 3 0
agpl-3.0                gnu             gnu org licenses agpl(?: 3 0)?
gfdl                    gnu             gnu org (?:licenses|copyleft) fdl
mpl-2.0                 mozilla         mozilla org (?:en us )?mpl 2 0
epl-1.0                 eclipse         eclipse org legal epl v10
epl-2.0                 eclipse         eclipse org legal epl (?:2 0|v20)
bsl-1.0                 boost           boost org license 1 0 txt
unlicense               unlicense       unlicense org
wtfpl                   wtfpl           wtfpl net
ofl-1.1                 ofl             scripts sil org ofl
odbl-1.0                odbl            opendatacommons org licenses odbl
cc0-1.0                 creativecommons creativecommons org publicdomain zero 1 0
public-domain           creativecommons creativecommons org publicdomain mark 1 0
cc-by                   creativecommons creativecommons org licenses by
cc-by-sa                creativecommons creativecommons org licenses by sa
cc-by-nd                creativecommons creativecommons org licenses by nd
cc-by-nc                creativecommons creativecommons org licenses by nc
cc-by-nc-sa             creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd             creativecommons creativecommons org licenses by nc nd
""",
)

_VERSION_RULES = parse_rules(
    80,
    """
apache-1.0              apache          apache (?:software )?LICENSE V1 0
apache-1.1              apache          apache (?:software )?LICENSE V1 1
apache-2.0              apache          apache (?:software |public )?LICENSE V2(?: 0)?
apache-2.0              apache          apache V2(?: 0)? LICENSEd?|UNDERapache V2(?: 0)?
gpl-1.0                 general         GPL (?:PUBLISHED |V)1
gpl-2.0                 general         GPL (?:PUBLISHED |V)2|version 2 of the gnu GPL
gpl-2.0-or-later        general         GPL (?:PUBLISHED |V)2(?: 0)? LATER
gpl-3.0                 general         GPL (?:PUBLISHED |V)3|version 3 of the gnu GPL
gpl-3.0-or-later        general         GPL (?:PUBLISHED |V)3(?: 0)? LATER
gpl-2.0                 gpl,gplv2,gpl2  gpl ?V2
gpl-2.0-or-later        gpl,gplv2,gpl2  gpl ?V2(?: 0)? LATER
gpl-3.0                 gpl,gplv3,gpl3  gpl ?V3
gpl-3.0-or-later        gpl,gplv3,gpl3  gpl ?V3(?: 0)? LATER
lgpl-2.0                library         library GPL (?:PUBLISHED |V)2
lgpl-2.0-or-later       library         library GPL (?:PUBLISHED |V)2(?: 0)? LATER
lgpl-2.1                lesser          lesser GPL (?:PUBLISHED |V)2(?: 1)?
lgpl-2.1-or-later       lesser          lesser GPL (?:PUBLISHED |V)2(?: 1)? LATER
lgpl-3.0                lesser          lesser GPL (?:PUBLISHED |V)3
lgpl-3.0-or-later       lesser          lesser GPL (?:PUBLISHED |V)3(?: 0)? LATER
lgpl-2.1                lgpl,lgplv2     lgpl ?V2 1
lgpl-2.1-or-later       lgpl,lgplv2     lgpl ?V2 1 LATER
lgpl-3.0                lgpl,lgplv3     lgpl ?V3
lgpl-3.0-or-later       lgpl,lgplv3     lgpl ?V3(?: 0)? LATER
agpl-1.0                affero          affero GPL (?:PUBLISHED |V)1
agpl-3.0                affero          affero GPL (?:PUBLISHED |V)3|affero gpl ?V3
agpl-3.0-or-later       affero          affero GPL (?:PUBLISHED |V)3(?: 0)? LATER
agpl-3.0                agpl,agplv3     agpl ?V3
agpl-3.0-or-later       agpl,agplv3     agpl ?V3(?: 0)? LATER
gfdl-1.2                documentation   free documentation LICENSE V1 2
gfdl-1.3                documentation   free documentation LICENSE V1 3
mpl-1.1                 mozilla,mpl     (?:mozilla public LICENSE|mpl) V1 1
mpl-2.0                 mozilla,mpl     (?:mozilla public LICENSE|mpl) V2 0
epl-1.0                 eclipse,epl     (?:eclipse public LICENSE|epl) V1 0
epl-2.0                 eclipse,epl     (?:eclipse public LICENSE|epl) V2 0
cddl-1.0                common,cddl     (?:common development and distribution LICENSE|cddl) V1 0
cddl-1.1                common,cddl     (?:common development and distribution LICENSE|cddl) V1 1
cpl-1.0                 common          common public LICENSE V1 0
eupl-1.1                european,eupl   (?:european union public LICENSE|eupl) V1 1
eupl-1.2                european,eupl   (?:european union public LICENSE|eupl) V1 2
artistic-1.0            artistic        artistic LICENSE V1 0
artistic-2.0            artistic        artistic LICENSE V2 0
afl-2.1                 academic        academic free LICENSE V2 1
afl-3.0                 academic        academic free LICENSE (?:afl )?V3 0
osl-3.0                 software,osl    (?:open software LICENSE|osl) V3 0
ecl-2.0                 educational     educational community LICENSE V2 0
lppl-1.3c               latex,lppl      (?:latex project public LICENSE|lppl) V1 3c
ofl-1.1                 font,ofl        (?:open font LICENSE|ofl) V1 1
php-3.01                php             php LICENSE V3 01|version 3 01 of the php LICENSE
zpl-2.1                 zope            zope public LICENSE (?:zpl )?V2 1
apsl-2.0                apple           apple public source LICENSE V2 0
cecill-2.1              cecill          cecill (?:LICENSE )?V2 1
cecill-b                cecill          cecill b
cecill-c                cecill          cecill c
mulanpsl-2.0            mulan           mulan (?:psl|permissive software LICENSE) V2
busl-1.1                business,busl   (?:business source LICENSE|busl) V1 1
elastic-2.0             elastic         elastic LICENSE V2(?: 0)?
bsd-2-clause            bsd             bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd LICENSE
bsd-3-clause            bsd             bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause            bsd             (?:new|modified|revised) bsd LICENSE
bsd-3-clause-clear      bsd             bsd 3 clause clear|clear bsd LICENSE
bsd-4-clause            bsd             bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
0bsd                    bsd,0bsd        0bsd|bsd zero clause|zero clause bsd
mit-0                   attribution     mit no attribution
cc0-1.0                 cc0             cc0 (?:1 0|LICENSE|public domain)|UNDERcc0
cc0-1.0                 zero            creative commons zero
cc-by-2.0               cc,commons      CC V2 0
cc-by-2.5               cc,commons      CC V2 5
cc-by-3.0               cc,commons      CC V3 0
cc-by-4.0               cc,commons      CC V4 0
cc-by-sa-2.0            cc,commons      CC SA V2 0
cc-by-sa-2.5            cc,commons      CC SA V2 5
cc-by-sa-3.0            cc,commons      CC SA (?:LICENSE )?V3 0
cc-by-sa-4.0            cc,commons      CC SA (?:LICENSE )?V4 0
cc-by-nd-3.0            cc,commons      CC ND V3 0
cc-by-nd-4.0            cc,commons      CC ND V4 0
cc-by-nc-2.0            cc,commons      CC NC V2 0
cc-by-nc-3.0            cc,commons      CC NC V3 0
cc-by-nc-4.0            cc,commons      CC NC V4 0
cc-by-nc-sa-2.0         cc,commons      CC NC SA V2 0
cc-by-nc-sa-3.0         cc,commons      CC NC SA V3 0
cc-by-nc-sa-4.0         cc,commons      CC NC SA V4 0
cc-by-nc-nd-2.0         cc,commons      CC NC ND V2 0
cc-by-nc-nd-3.0         cc,commons      CC NC ND V3 0
cc-by-nc-nd-4.0         cc,commons      CC NC ND V4 0
cdla-permissive-2.0     permissive      (?:cdla|community data LICENSE agreement) permissive V2 0
cdla-sharing-1.0        sharing         (?:cdla|community data LICENSE agreement) sharing V1 0
ogl-uk-3.0              government      open government LICENSE V3 0
etalab-2.0              ouverte         licence ouverte (?:open licence )?V2 0
dl-de-by-2.0            datenlizenz     datenlizenz deutschland GAPnamensnennung GAP2 0
""",
)

_LICENSE_TEXT_RULES = parse_rules(
    70,
    """
mit                     hereby          permission is hereby granted free of charge to any person obtaining a copy
bsl-1.0                 hereby          hereby granted free of charge to any person or organization obtaining a copy
isc                     hereby          for any purpose with or without fee is hereby granted provided that
0bsd                    hereby          for any purpose with or without fee is hereby granted the software is provided
hpnd                    hereby          and its documentation for any purpose and without fee is hereby granted
bsd                     redistribution  BSD
bsd-2-clause            redistribution  BSD PAGEprovided with the distribution this software is provided
bsd-3-clause            redistribution  BSD PAGEwith the distribution (?:3 )?(?:neither the names?|the names? of)
bsd-4-clause            advertising     BSD PAGEall advertising materials mentioning features
zlib                    misrepresented  the origin of this software must not be misrepresented
unlicense               unencumbered    free and unencumbered software released into the public domain
wtfpl                   want            do what the [^ ]+ you want to public LICENSE
beerware                beer            you can buy me a beer in return
json                    evil            the software shall be used for good not evil
blessing                blessing        in place of a legal notice here is a blessing
fsfap                   royalty         are permitted in any medium without royalty provided the copyright notice
postgresql              agreement       without fee and without a written agreement is hereby granted
apache-2.0              asf             the asf licenses this file to you
gpl                     redistribute    you can redistribute it and or modify it under the terms of the gnu gpl
gfdl                    invariant       with no invariant sections (?:with )?no front cover texts
perl                    perl            under the same terms as perl itself
ruby                    ruby            under the same (?:terms|LICENSE) as ruby
ofl-1.1                 font            with reserved font names?
gutenberg               gutenberg       project gutenberg (?:tm )?LICENSE
""",
)

_NAME_RULES = parse_rules(
    60,
    """
mit                     license,licence (?:mit|expat) (?:style )?LICENSE|LICENSE mit
mit                     licensed        mit licensed
mit                     under           (?:licen[sc]ed|released|distributed|available) UNDERmit
mit                     lizenz          unter der mit lizenz
mit                     licencia        licencia mit
apache                  apache          apache (?:software )?LICENSE|apache lizenz|licen(?:ce|cia) apache
bsd                     bsd             bsd (?:style |like )?LICENSEd?|bsd lizenz|licen(?:ce|cia) bsd
isc                     isc             isc LICENSE
x11                     x11             x11 LICENSE
zlib                    zlib            zlib (?:libpng )?LICENSE
ncsa                    ncsa            ncsa open source LICENSE
bsl-1.0                 boost           boost software LICENSE
psf-2.0                 python,psf      (?:python software foundation|psf) LICENSE
openssl                 openssl         openssl LICENSE
postgresql              postgresql      postgresql LICENSE
unlicense               unlicense       the unlicense
wtfpl                   wtfpl           wtfpl
beerware                beerware,beer   beer ?ware LICENSE
upl-1.0                 universal       universal permissive LICENSE
blueoak-1.0.0           oak             blue oak model LICENSE
ms-pl                   microsoft       microsoft public LICENSE
ms-rl                   microsoft       microsoft reciprocal LICENSE
sspl-1.0                server          server side public LICENSE
polyform-noncommercial  polyform        polyform noncommercial
polyform-shield         polyform        polyform shield
commons-clause          commons         commons clause
gpl                     general         (?:gnu )?GPL
gpl                     gpl             gnu gpl|gpl LICENSEd?|UNDERgpl
gpl                     publique        licence publique générale
gpl                     licencia        licencia pública general
lgpl                    lesser,library  (?:gnu )?(?:lesser|library) GPL
lgpl                    lgpl            lgpl
agpl                    affero          (?:gnu )?affero (?:GPL|gpl)
agpl                    agpl            agpl
gfdl                    gnu,gfdl        gnu free documentation LICENSE|gfdl
mpl                     mozilla         mozilla public LICENSE
epl                     eclipse         eclipse public LICENSE
cddl                    common          common development and distribution LICENSE
eupl                    european        european union public LICENSE
artistic                artistic        UNDER(?:perl )?artistic LICENSE
lppl                    latex           latex project public LICENSE
ofl                     font            open font LICENSE
odbl-1.0                database,odbl   open database LICENSE|odbl
odc-by-1.0              commons         open data commons attribution
pddl-1.0                dedication      public domain dedication and LICENSE
ogl-uk                  government      open government LICENSE
free-art                art             free art LICENSE|licence art libre
openrail                openrail,rail   openrail|open rail m
cc-by                   cc,commons      CC
cc-by-sa                cc,commons      CC SA
cc-by-nd                cc,commons      CC ND
cc-by-nc                cc,commons      CC NC
cc-by-nc-sa             cc,commons      CC NC SA
cc-by-nc-nd             cc,commons      CC NC ND
cc-by                   namensnennung   creative commons namensnennung
cc-by-sa                namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc                namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa                partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc                commerciale     (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by                   commons         creative commons (?:atribución|reconocimiento)
cc-by-sa                compartirigual  (?:creative commons )?(?:atribución|reconocimiento) compartirigual
cc-by-nc                nocomercial     (?:creative commons )?(?:atribución|reconocimiento) nocomercial
""",
)

_STATEMENT_RULES = parse_rules(
    40,
    """
reserved                reserved        all rights (?:are )?reserved
reserved                vorbehalten     alle rechte vorbehalten
reserved                droits          tous droits r(?:é|É|e)serv(?:é|É|e)s
reserved                derechos        todos los derechos reservados|reservados todos los derechos
reserved                diritti         tutti i diritti (?:sono )?riservati
reserved                direitos        todos os direitos reservados
reserved                voorbehouden    alle rechten voorbehouden
reserved                prawa           wszelkie prawa zastrzeżone
reserved                права           (?:В|в)се права защищены
public-domain           domain          (?:released|placed|dedicated) (?:into|in|to) the public domain
public-domain           domain          (?:work|file|code|software|text|book|image) is in the public domain
public-domain           gemeinfrei      (?:ist|sind) gemeinfrei
public-domain           domaine         (?:est|placée?) dans le domaine public
proprietary             proprietary     proprietary and confidential|confidential and proprietary
proprietary             prohibited      unauthori[sz]ed (?:copying|reproduction|distribution) GAPprohibited
proprietary             reproduced      no part of this [^ ]+ may be reproduced
proprietary             permission      may not be (?:copied|reproduced|distributed) GAPwithout GAPpermission
proprietary             rewritten       may not be published broadcast rewritten or redistributed
eula                    agreement       end user LICENSE agreement
noncommercial           only            for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
noncommercial           commercial      commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)
research-only           research        for (?:academic )?research (?:use|purposes) only
no-model-training       train,training  (?:may|must|shall) not be used (?:to train|for training) GAPmodels?
no-model-training       mining          (?:rights|those) for text and data mining
""",
)

_HINT_RULES = parse_rules(
    20,
    """
creative-commons        commons         creative commons
creative-commons        reserved        some rights reserved
copyright               copyright       copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright               ©               © (?:19|20)[0-9]{2}
license-file            file            see the (?:accompanying )?(?:LICENSE|copying) (?:txt |md )?file
dual-license            dual            dual LICENSEd?
""",
)

RULES = (
    *_SPDX_TAG_RULES,
    *_NEGATION_RULES,
    *_URL_RULES,
    *_VERSION_RULES,
    *_LICENSE_TEXT_RULES,
    *_NAME_RULES,
    *_STATEMENT_RULES,
    *_HINT_RULES,
)
