"""Detection rules for license and rights statements.

Each line is a label, a keyword that every match contains as a whole word, and a regular expression.
Patterns run on text normalized to lowercase words separated by single spaces, so ``GPL-2.0``
becomes ``gpl 2 0`` and a URL becomes ``gnu org licenses``. They match whole words only.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. Rules without a ``label`` only suppress overlapping matches.

    The label of an ``anchor`` rule is reported even if another rule suppresses its match.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    anchor: bool = False


_PATTERN_MACROS = {
    "<lic>": "licen[cs]e",
    "<v>": "(?:version |ver |v |v)?",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published) under"
    "(?: the terms of)?(?: the| an?)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<year>": "(?:19|20)[0-9]{2}",
}

_ANCHOR_RULES = """
cc-by     cc        cc by
gpl       general   general public license
reserved  reserved  all rights reserved
"""

_NEGATION_RULES = """
-  not           not <under> (?:gnu )?(?:[al]?gpl|mit|bsd|apache|mpl)(?: <lic>)?
-  longer        no longer <under> (?:gnu )?(?:[al]?gpl|mit|bsd|apache|mpl)(?: <lic>)?
-  compatible    (?:[al]?gpl|mit|bsd|apache)(?: <lic>)? compatible
-  compatible    compatible with the (?:gnu )?(?:[al]?gpl|mit|bsd|apache)(?: <lic>)?
-  incompatible  incompatible with the (?:gnu )?(?:[al]?gpl|mit|bsd|apache)(?: <lic>)?
-  domain        (?:not|never|no longer)(?: yet)? in the public domain
-  domain        information (?:is |was )?(?:already )?in the public domain
-  agreement     contributor <lic> agreement
-  confidential  (?:not|non) confidential(?: and proprietary)?
"""

_LICENSE_TEXT_RULES = """
mit            hereby           permission is hereby granted free of charge to any person obtaining a copy of this software
mit            substantial      permission notice shall be included in all copies or substantial portions
isc            hereby           distribute this software for any purpose with or without fee is hereby granted
hpnd           hereby           and its documentation for any purpose and without fee is hereby granted
bsd            redistribution   redistribution and use in source and binary forms with or without modification
bsd            redistributions  redistributions of source code must retain the above copyright notice
bsd-3-clause   endorse          contributors may be used to endorse or promote products derived from this software
bsd-4-clause   advertising      all advertising materials mentioning features or use of this software
apache-2.0     compliance       you may not use this file except in compliance with the <lic>
apache-2.0     asf              licensed to the apache software foundation asf under one or more
gpl-2.0        freedom          the licenses for most software are designed to take away your freedom
gpl-3.0        copyleft         the gnu general public license is a free copyleft license
agpl-3.0       affero           the gnu affero general public license is a free copyleft license
lgpl-3.0       incorporates     lesser general public license incorporates the terms and conditions of version 3
gfdl           invariant        with no invariant sections no front cover texts
mpl-2.0        mozilla          this source code form is subject to the terms of the mozilla public <lic>(?: v 2 0)?
mpl-2.0        mpl              if a copy of the mpl was not distributed with this file
epl            eclipse          the accompanying program is provided under the terms of this eclipse public <lic>
zlib           misrepresented   the origin of this software must not be misrepresented
bsl-1.0        organization     to any person or organization obtaining a copy of the software and accompanying
unlicense      unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0        waived           has waived all copyright and related or neighbou?ring rights
ofl            font             to any person obtaining a copy of the font software
postgresql     hereby           without fee and without a written agreement is hereby granted
beerware       beer             you can buy me a beer in return
json           evil             the software shall be used for good not evil
fsfap          royalty          with or without modification are permitted in any medium without royalty
fsful          unlimited        the free software foundation gives unlimited permission to copy
artistic       perl             under the same terms as perl itself
ruby           ruby             under the same terms as ruby(?: itself)?
ncsa           deal             to deal with the software without restriction
blessing       blessing         in place of a legal notice here is a blessing
commons-clause sell             does not grant to you the right to sell the software
"""

_VERSION_RULES = """
gpl-1.0            general    gnu general public <lic> <fsf><v>1(?: 0)?
gpl-2.0            general    (?:gnu )?general public <lic> <fsf><v>2(?: 0)?
gpl-3.0            general    (?:gnu )?general public <lic> <fsf><v>3(?: 0)?
gpl-2.0-or-later   general    (?:gnu )?general public <lic> <fsf><v>2(?: 0)? <later>
gpl-3.0-or-later   general    (?:gnu )?general public <lic> <fsf><v>3(?: 0)? <later>
gpl-2.0            gpl        (?:gnu )?gpl <v>2(?: 0)?
gpl-3.0            gpl        (?:gnu )?gpl <v>3(?: 0)?
gpl-2.0-or-later   gpl        (?:gnu )?gpl <v>2(?: 0)? <later>
gpl-3.0-or-later   gpl        (?:gnu )?gpl <v>3(?: 0)? <later>
gpl-2.0            gplv2      gplv2
gpl-3.0            gplv3      gplv3
gpl-2.0-or-later   gplv2      gplv2 <later>
gpl-3.0-or-later   gplv3      gplv3 <later>
lgpl-2.0           library    (?:gnu )?library general public <lic> <fsf><v>2(?: 0)?(?: <later>)?
lgpl-2.1           lesser     (?:gnu )?lesser general public <lic> <fsf><v>2 1
lgpl-3.0           lesser     (?:gnu )?lesser general public <lic> <fsf><v>3(?: 0)?
lgpl-2.1-or-later  lesser     (?:gnu )?lesser general public <lic> <fsf><v>2 1 <later>
lgpl-3.0-or-later  lesser     (?:gnu )?lesser general public <lic> <fsf><v>3(?: 0)? <later>
lgpl-2.1           lgpl       lgpl <v>2 1
lgpl-3.0           lgpl       lgpl <v>3(?: 0)?
lgpl-2.1           lgplv2     lgplv2 1
lgpl-3.0           lgplv3     lgplv3
agpl-3.0           affero     (?:gnu )?affero (?:general public <lic>|gpl) <fsf><v>3(?: 0)?
agpl-3.0-or-later  affero     (?:gnu )?affero (?:general public <lic>|gpl) <fsf><v>3(?: 0)? <later>
agpl-3.0           agpl       agpl <v>3(?: 0)?
agpl-3.0           agplv3     agplv3
gfdl-1.2           gnu        gnu free documentation <lic> <v>1 2
gfdl-1.3           gnu        gnu free documentation <lic> <v>1 3
apache-1.1         apache     apache (?:software )?(?:<lic> )?<v>1 1
apache-2.0         apache     apache (?:software )?<lic> <v>2(?: 0)?
apache-2.0         apache     apache <v>2 0(?: <lic>)?
apache-2.0         apache     apache org licenses license 2 0
mpl-1.1            mozilla    mozilla public <lic> <v>1 1
mpl-2.0            mozilla    mozilla public <lic> <v>2(?: 0)?
mpl-1.1            mpl        mpl <v>1 1
mpl-2.0            mpl        mpl <v>2 0
epl-1.0            eclipse    eclipse public <lic> <v>1 0
epl-2.0            eclipse    eclipse public <lic> <v>2 0
epl-1.0            epl        epl (?:<v>1 0|v10)
epl-2.0            epl        epl <v>2 0
cpl-1.0            common     common public <lic> <v>1 0
cddl-1.0           cddl       cddl <v>1 0
cddl-1.1           cddl       cddl <v>1 1
eupl-1.1           eupl       eupl <v>1 1
eupl-1.2           eupl       eupl <v>1 2
0bsd               bsd        (?:zero clause bsd|bsd zero clause)(?: <lic>)?
0bsd               0bsd       0bsd
bsd-2-clause       bsd        (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <lic>)?
bsd-2-clause       simplified simplified bsd <lic>
bsd-2-clause       freebsd    freebsd <lic>
bsd-3-clause       bsd        (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <lic>)?
bsd-3-clause       bsd        (?:new|modified|revised) bsd <lic>
bsd-4-clause       bsd        (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <lic>)
mit-0              attribution mit no attribution(?: <lic>)?
artistic-1.0       artistic   artistic (?:<lic> )?<v>1 0
artistic-2.0       artistic   artistic (?:<lic> )?<v>2 0
afl-3.0            academic   academic free <lic> (?:afl )?<v>3 0
osl-3.0            software   open software <lic> (?:osl )?<v>3 0
bsl-1.0            boost      boost software <lic>(?: <v>1 0)?
ofl-1.1            font       (?:sil )?open font <lic> <v>1 1
ofl-1.1            ofl        ofl <v>1 1
lppl-1.3           latex      latex project public <lic> (?:either )?<v>1 3c?
php-3.01           php        (?:php <lic> <v>3 01|version 3 01 of the php <lic>)
zpl-2.1            zope       zope public <lic> (?:zpl )?<v>2 1
ecl-2.0            educational educational community <lic> <v>2 0
cecill-2.1         cecill     cecill (?:<lic> )?<v>2 1
cecill-b           cecill     cecill b
cecill-c           cecill     cecill c
mulanpsl-2.0       mulan      mulan (?:psl|permissive software <lic>) <v>2
busl-1.1           business   business source <lic> <v>1 1
elastic-2.0        elastic    elastic <lic> <v>2(?: 0)?
sspl-1.0           sspl       sspl <v>1(?: 0)?
odbl-1.0           odbl       odbl <v>1 0
cc0-1.0            cc0        cc0 1 0(?: universal)?(?: public domain dedication)?
cc0-1.0            publicdomain creativecommons org publicdomain zero 1 0
cc-pdm-1.0         publicdomain creativecommons org publicdomain mark 1 0
cc-by-2.0          cc         cc by 2 0
cc-by-3.0          cc         cc by 3 0
cc-by-4.0          cc         cc by 4 0
cc-by-sa-2.0       cc         cc by sa 2 0
cc-by-sa-3.0       cc         cc by sa 3 0
cc-by-sa-4.0       cc         cc by sa 4 0
cc-by-nd-3.0       cc         cc by nd 3 0
cc-by-nd-4.0       cc         cc by nd 4 0
cc-by-nc-3.0       cc         cc by nc 3 0
cc-by-nc-4.0       cc         cc by nc 4 0
cc-by-nc-sa-3.0    cc         cc by nc sa 3 0
cc-by-nc-sa-4.0    cc         cc by nc sa 4 0
cc-by-nc-nd-3.0    cc         cc by nc nd 3 0
cc-by-nc-nd-4.0    cc         cc by nc nd 4 0
cc-by-3.0          commons    creative commons attribution 3 0
cc-by-4.0          commons    creative commons attribution 4 0
cc-by-sa-3.0       attribution attribution <sa> (?:<lic> )?3 0
cc-by-sa-4.0       attribution attribution <sa> (?:<lic> )?4 0
cc-by-nd-4.0       attribution attribution <nd> 4 0
cc-by-nc-4.0       attribution attribution <nc> 4 0
cc-by-nc-sa-4.0    attribution attribution <nc> <sa> 4 0
cc-by-nc-nd-4.0    attribution attribution <nc> <nd> 4 0
ogl-uk-3.0         government open government <lic> <v>3(?: 0)?
dl-de-by-2.0       datenlizenz datenlizenz deutschland (?:– )?namensnennung (?:– )?<v>2 0
etalab-2.0         ouverte    licence ouverte (?:open <lic> )?<v>2 0
"""

_NAME_RULES = """
gpl             gnu              gnu (?:general public <lic>|gpl|public <lic>)
gpl             gpl              (?:<under> gpl|gpl licen[cs]ed?)
gpl             gpl              gnu org (?:licenses|copyleft) gpl
gpl             générale         licence publique générale gnu
gpl             pública          licencia pública general(?: de)? gnu
lgpl            general          (?:gnu )?(?:lesser|library) general public <lic>
lgpl            lgpl             (?:gnu )?lgpl
agpl            affero           (?:gnu )?affero (?:general public <lic>|gpl)
agpl            agpl             (?:gnu )?agpl
gfdl            gnu              gnu (?:free documentation <lic>|fdl)
gfdl            gfdl             gfdl
classpath       classpath        classpath exception
mit             license          (?:mit|expat)(?: style| x11)? license
mit             licence          (?:mit licence|sous licence mit)
mit             licensed         mit licensed
mit             under            <under> mit
mit             lizenz           unter der mit lizenz
mit             licencia         licencia mit
mit             opensource       opensource org licenses? mit
mit             spdx             spdx license identifier mit
x11             x11              x11 <lic>
isc             isc              (?:isc <lic>|<under> isc|spdx license identifier isc)
bsd             bsd              (?:bsd(?: style| like)? licen[cs]ed?|<under> bsd)
apache          apache           (?:apache(?: software)? licen[cs]ed?|<under> apache)
mpl             mozilla          mozilla public <lic>
npl             netscape         netscape public <lic>
epl             eclipse          eclipse public <lic>
edl             eclipse          eclipse distribution <lic>
ipl             ibm              ibm public <lic>
cddl            distribution     common development and distribution <lic>
eupl            european         european union public <lic>
artistic        perl             perl artistic <lic>
afl             academic         academic free <lic>
zlib            zlib             zlib(?: libpng)? <lic>
libpng          libpng           libpng <lic>
openssl         openssl          openssl <lic>
curl            curl             curl <lic>
python          python           python software foundation <lic>
python          psf              psf <lic>
postgresql      postgresql       postgresql <lic>
ruby            ruby             ruby <lic>
vim             vim              vim <lic>
w3c             w3c              w3c (?:software|document|software and document)(?: notice and)? <lic>
unicode         unicode          unicode (?:inc )?<lic>(?: agreement)?
ncsa            ncsa             (?:university of illinois )?ncsa open source <lic>
ms-pl           microsoft        microsoft public <lic>
ms-rl           microsoft        microsoft reciprocal <lic>
apsl            apple            apple public source <lic>
upl             permissive       universal permissive <lic>
cpal            attribution      common public attribution <lic>
rpl             reciprocal       reciprocal public <lic>
sleepycat       sleepycat        sleepycat (?:public )?<lic>
nasa            nasa             nasa open source agreement
blueoak         oak              blue oak model <lic>
ofl             font             (?:sil )?open font <lic>
lppl            latex            latex project public <lic>
cecill          cecill           (?:licence cecill|cecill <lic>)
cern-ohl        cern             cern (?:open hardware <lic>|ohl)
unlicense       unlicense        (?:the unlicense|unlicense org|identifier unlicense)
wtfpl           wtfpl            wtfpl
beerware        beer             beer ware <lic>
hippocratic     hippocratic      hippocratic <lic>
sspl            server           server side public <lic>
busl            business         business source <lic>
polyform        polyform         polyform (?:noncommercial|shield|strict|small business|free trial)
commons-clause  commons          commons clause
openrail        openrail         (?:creativeml |bigscience |bigcode )?openrail(?: m)?
odbl            database         open database <lic>
odc-by          commons          open data commons attribution <lic>
pddl            dedication       public domain dedication and <lic>
cdla            community        community data <lic> agreement
ogl             government       open government <lic>
opl             publication      open publication <lic>
fal             art              (?:free art <lic>|licence art libre)
cc0             cc0              cc0
cc0             zero             (?:creative commons|cc) zero
cc-by           commons          creative commons (?:attribution|by|namensnennung|atribución|paternité)
cc-by-sa        cc               cc by sa
cc-by-nd        cc               cc by nd
cc-by-nc        cc               cc by nc
cc-by-nc-sa     cc               cc by nc sa
cc-by-nc-nd     cc               cc by nc nd
cc-by-sa        commons          creative commons (?:attribution <sa>|by sa)
cc-by-nd        commons          creative commons (?:attribution <nd>|by nd)
cc-by-nc        commons          creative commons (?:attribution <nc>|by nc)
cc-by-nc-sa     commons          creative commons (?:attribution <nc> <sa>|by nc sa)
cc-by-nc-nd     commons          creative commons (?:attribution <nc> <nd>|by nc nd)
cc-by           creativecommons  creativecommons org licenses by
cc-by-sa        creativecommons  creativecommons org licenses by sa
cc-by-nd        creativecommons  creativecommons org licenses by nd
cc-by-nc        creativecommons  creativecommons org licenses by nc
cc-by-nc-sa     creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd     creativecommons  creativecommons org licenses by nc nd
public-domain   domain           (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain   domain           (?:work|file|image|code|text|book) is in the public domain
public-domain   domain           public domain mark
public-domain   government       work of the (?:united states|u s|us)(?: federal)? government
public-domain   restrictions     no known copyright restrictions
public-domain   gemeinfrei       gemeinfrei
public-domain   domaine          dans le domaine public
public-domain   dominio          (?:de|en el) dominio público
reserved        vorbehalten      alle rechte vorbehalten
reserved        réservés         tous droits réservés
reserved        derechos         todos los derechos reservados
reserved        direitos         todos os direitos reservados
reserved        diritti          tutti i diritti(?: sono)? riservati
reserved        voorbehouden     alle rechten voorbehouden
reserved        zastrzeżone      wszelkie prawa zastrzeżone
reserved        защищены         все права защищены
proprietary     confidential     (?:proprietary and confidential|confidential and proprietary)
proprietary     agreement        end user <lic> agreement
proprietary     secrets          contains (?:valuable )?trade secrets
proprietary     licensed         is licensed not sold
no-copying      reproduced       no part of this [a-z]+ may be reproduced
no-copying      prohibited       unauthori[sz]ed (?:copying|reproduction|distribution)(?: [a-z]+){0,8} prohibited
no-copying      rewritten        may not be published broadcast rewritten or redistributed
no-copying      permission       not be (?:reproduced|copied)(?: [a-z]+){0,8} without(?: [a-z]+){0,3} permission
no-copying      nachdruck        nachdruck verboten
no-copying      interdite        reproduction interdite
no-copying      prohibida        prohibida (?:su|la) reproducción
non-commercial  only             for (?:personal (?:and |or )?)?<nc> (?:use|purposes) only
research-only   only             for (?:academic|research|educational) (?:use|purposes) only
no-training     mining           text and data mining (?:is |are |rights are )?(?:prohibited|reserved)
no-training     train            not be used to train (?:ai|artificial intelligence|machine learning|language models)
"""

_HINT_RULES = """
copyright         copyright        copyright (?:c |© ?)?<year>
copyright         ©                © <year>
copyright         copyright        protected by (?:international )?copyright
copyright         urheberrechtlich urheberrechtlich geschützt
some-reserved     reserved         some rights reserved
creative-commons  commons          creative commons
open-source       source           open source <lic>
copyleft          copyleft         copyleft <lic>
dual-licensed     dual             dual licen[cs]ed
fair-use          fair             fair use (?:notice|disclaimer)
unknown           spdx             spdx license identifier [^ ]+
unknown           licensed         licensed under(?: [^ ]+){1,6}
unknown           file             see the (?:file )?(?:<lic>|copying)(?: txt| md)? file
"""


def _parse_rules(
    table: str, priority: int, confidence: float, anchor: bool = False
) -> list[Signature]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(
            None if label == "-" else label,
            keyword,
            pattern,
            priority,
            confidence,
            anchor,
        )
        for label, keyword, pattern in lines
    ]


SIGNATURES = (
    *_parse_rules(_NEGATION_RULES, priority=6, confidence=0.0),
    *_parse_rules(_LICENSE_TEXT_RULES, priority=5, confidence=1.0),
    *_parse_rules(_VERSION_RULES, priority=4, confidence=0.95),
    *_parse_rules(_NAME_RULES, priority=3, confidence=0.85),
    *_parse_rules(_ANCHOR_RULES, priority=2, confidence=0.7, anchor=True),
    *_parse_rules(_HINT_RULES, priority=1, confidence=0.4),
)
