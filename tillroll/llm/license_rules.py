r"""Signatures of licenses, as regular expressions over normalised words.

Texts are matched in small letters, with one space between words and nothing
else: ``(c) GPL-2.0+`` reads ``c gpl 2 0``.  A line holds a kind, a label and an
expression.  The word in brackets above a group must stand in a text before any
expression of the group is tried.

Kinds, strongest first: ``text`` (a sentence of the license itself), ``notice``
(words that put something under it), ``link`` and ``name``.  Within a kind the
longer match wins, then the earlier line.
"""

SIGNATURES = r"""
[apache]
text apache-2.0 apache license version 2 0 january 2004
text apache-1.1 the apache software license version 1 1
text apache-1.1 products derived from this software may not be called apache nor may apache appear in their name
notice apache-2.0 (?:dual )?licen[sc]ed under the apache (?:software )?licen[sc]e (?:v|version )?2(?: 0)?
notice apache-2.0 licensed under apache(?: license)? (?:v|version )?2(?: 0)?
notice apache-2.0 licensed to the apache software foundation asf under one or more contributor license agreements
notice apache-2.0 (?:released|distributed|available|published) under (?:the )?apache(?: license)? (?:v|version )?2(?: 0)?
notice apache-1.1 (?:released|distributed|available|licensed) under (?:the )?apache(?: software)? license (?:v|version )?1 1
link apache-2.0 apache org licenses license 2 0
link apache-1.1 apache org licenses license 1 1
link apache-2.0 opensource org licenses? apache 2 0
name apache-2.0 apache(?: software)? license (?:v|version )?2(?: 0)?
name apache-2.0 apache 2 0
name apache-1.1 apache(?: software)? license (?:v|version )?1 1
name apache-1.0 apache(?: software)? license (?:v|version )?1 0

[apachev2]
name apache-2.0 apachev2

[mit]
notice mit (?:released|distributed|available|published|provided|licen[sc]ed) under (?:the )?(?:terms of the )?mit(?: x11)? licen[sc]e
notice mit licen[sc]ed under mit
notice mit this (?:project|software|library|package|code|work) is mit licen[sc]ed
link mit opensource org licenses? mit
link mit mit license org
name mit (?:the )?mit licen[sc]e mit
name mit-0 mit no attribution
name mit-0 mit 0
name x11 mit x11(?: licen[sc]e)?

[sublicense]
text mit without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
text ncsa deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense

[noninfringement]
text mit the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement

[gnu]
text gpl-3.0 gnu general public license version 3 29 june 2007
text gpl-2.0 gnu general public license version 2 june 1991
text gpl-1.0 gnu general public license version 1 february 1989
text lgpl-3.0 gnu lesser general public license version 3 29 june 2007
text lgpl-2.1 gnu lesser general public license version 2 1 february 1999
text lgpl-2.0 gnu library general public license version 2 june 1991
text agpl-3.0 gnu affero general public license version 3 19 november 2007
text gfdl-1.3 gnu free documentation license version 1 3 3 november 2008
text gfdl-1.2 gnu free documentation license version 1 2 november 2002
text gfdl-1.1 gnu free documentation license version 1 1 march 2000
notice gpl-3.0-or-later terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
notice gpl-2.0-or-later terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
notice gpl-2.0-only terms of the gnu general public license version 2 (?:only )?as published by the free software foundation
notice gpl-3.0-only terms of the gnu general public license version 3 (?:only )?as published by the free software foundation
notice lgpl-3.0-or-later terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
notice lgpl-2.1-or-later terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
notice lgpl-2.0-or-later terms of the gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
notice agpl-3.0-or-later terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
notice gfdl-1.3-or-later terms of the gnu free documentation license version 1 3 or any later version
notice gfdl-1.2-or-later terms of the gnu free documentation license version 1 2 or any later version
notice gpl-3.0 (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?gnu (?:gpl|general public license) ?(?:v|version )?3(?: 0)?
notice gpl-2.0 (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?gnu (?:gpl|general public license) ?(?:v|version )?2(?: 0)?
notice gpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?gnu (?:gpl|general public license)
notice lgpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?gnu (?:lgpl|lesser general public license)
notice gpl you should have received a copy of the gnu general public license
notice lgpl you should have received a copy of the gnu (?:lesser|library) general public license
notice agpl you should have received a copy of the gnu affero general public license
link gpl-3.0 gnu org licenses gpl 3 0
link gpl-2.0 gnu org licenses (?:old licenses )?gpl 2 0
link gpl gnu org (?:licenses|copyleft) gpl
link lgpl gnu org (?:licenses|copyleft) lgpl
link agpl gnu org licenses agpl
link gfdl gnu org (?:licenses|copyleft) fdl
name gpl-3.0 gnu (?:gpl|general public license) ?(?:v|version )?3(?: 0)?
name gpl-2.0 gnu (?:gpl|general public license) ?(?:v|version )?2(?: 0)?
name lgpl-3.0 gnu (?:lgpl|lesser general public license) ?(?:v|version )?3(?: 0)?
name lgpl-2.1 gnu (?:lgpl|lesser general public license) ?(?:v|version )?2 1
name agpl-3.0 gnu (?:agpl|affero general public license) ?(?:v|version )?3(?: 0)?
name lgpl gnu lesser general public license
name lgpl gnu library general public license
name agpl gnu affero general public license
name gfdl gnu free documentation license
name gpl gnu gpl
name classpath-exception gnu classpath exception

[copyleft]
text gpl-3.0 the gnu general public license is a free copyleft license for software and other kinds of works

[gpl]
notice gpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?gpl
name gpl-3.0 gpl (?:v|version )?3(?: 0)?
name gpl-2.0 gpl (?:v|version )?2(?: 0)?
[gplv3]
name gpl-3.0 (?:gnu )?gplv3
[gplv2]
name gpl-2.0 (?:gnu )?gplv2
[lgpl]
notice lgpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?lgpl
name lgpl-3.0 lgpl (?:v|version )?3(?: 0)?
name lgpl-2.1 lgpl (?:v|version )?2 1
[lgplv3]
name lgpl-3.0 (?:gnu )?lgplv3
[agpl]
notice agpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?agpl
name agpl-3.0 agpl (?:v|version )?3(?: 0)?
[agplv3]
name agpl-3.0 (?:gnu )?agplv3

[redistributions]
text bsd-2-clause redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
text bsd-2-clause redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
text bsd-1-clause redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer this software is provided by
[endorse]
text bsd-3-clause neither the names? of (?:\S+ ){1,12}?(?:nor|or) the names of (?:its|any|the) (?:\S+ ){0,6}?contributors may be used to endorse or promote products derived from this software without specific prior written permission
text bsd-3-clause may not be used to endorse or promote products derived from this software without specific prior written permission
[advertising]
text bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledge?ment
[bsd]
notice bsd (?:released|distributed|available|published|licen[sc]ed) under (?:the |a )?(?:terms of the )?bsd(?: style)?(?: licen[sc]e)?
notice bsd-3-clause (?:released|distributed|available|published|licen[sc]ed) under (?:the |a )?(?:3 clause|three clause|new|modified|revised) bsd(?: licen[sc]e)?
notice bsd-2-clause (?:released|distributed|available|published|licen[sc]ed) under (?:the |a )?(?:2 clause|two clause|simplified) bsd(?: licen[sc]e)?
notice bsd use of this source code is governed by a bsd style license that can be found in the license file
link bsd-3-clause opensource org licenses? bsd 3 clause
link bsd-2-clause opensource org licenses? bsd 2 clause
link bsd opensource org licenses? bsd license
name bsd-0-clause (?:0|zero) clause bsd(?: licen[sc]e)?
name bsd-2-clause (?:2|two) clause bsd(?: licen[sc]e)?
name bsd-3-clause (?:3|three) clause bsd(?: licen[sc]e)?
name bsd-4-clause (?:4|four) clause bsd(?: licen[sc]e)?
name bsd-2-clause bsd 2 clause
name bsd-3-clause bsd 3 clause
name bsd-4-clause bsd 4 clause
name bsd-3-clause (?:new|modified|revised) bsd licen[sc]e
name bsd-2-clause simplified bsd licen[sc]e
name bsd bsd(?: style)? licen[sc]e

[isc]
notice isc (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?isc licen[sc]e
link isc opensource org licenses? isc
name isc isc licen[sc]e
[hereby]
text mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
text isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
text bsd-0-clause permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
text hpnd permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
text bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
text ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software

[mozilla]
text mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
text mpl-1.1 the contents of this file are subject to the mozilla public license version 1 1
notice mpl-2.0 (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?mozilla public licen[sc]e ?(?:v|version )? ?2(?: 0)?
link mpl-2.0 mozilla org mpl 2 0
link mpl-1.1 mozilla org mpl mpl 1 1
name mpl-2.0 mozilla public licen[sc]e (?:v |version )?2(?: 0)?
name mpl-1.1 mozilla public licen[sc]e (?:v |version )?1 1
name mpl mozilla public licen[sc]e
[mpl]
notice mpl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?mpl
name mpl-2.0 mpl (?:v |version )?2(?: 0)?
name mpl-1.1 mpl (?:v |version )?1 1

[eclipse]
text epl-1.0 this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
text epl-2.0 this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |v)?2 0
link epl eclipse org legal epl
name epl-2.0 eclipse public licen[sc]e (?:v|v |version )?2(?: 0)?
name epl-1.0 eclipse public licen[sc]e (?:v|v |version )?1(?: 0)?
name epl eclipse public licen[sc]e
name edl-1.0 eclipse distribution licen[sc]e (?:v|v |version )?1 0
[accompanying]
text epl the accompanying program is provided under the terms of this (?:eclipse|common) public license agreement
text cpl-1.0 the accompanying program is provided under the terms of this common public license
text bsl-1.0 distributed under the boost software license version 1 0 see accompanying file

[boost]
text bsl-1.0 boost software license version 1 0 august 17th 2003
link bsl-1.0 boost org license 1 0
name bsl-1.0 boost software licen[sc]e(?: version)?(?: 1 0)?

[creative]
text cc-by-4.0 creative commons attribution 4 0 international public license
text cc-by-sa-4.0 creative commons attribution sharealike 4 0 international public license
text cc-by-nc-4.0 creative commons attribution noncommercial 4 0 international public license
text cc-by-nd-4.0 creative commons attribution noderivatives 4 0 international public license
text cc-by-nc-sa-4.0 creative commons attribution noncommercial sharealike 4 0 international public license
text cc-by-nc-nd-4.0 creative commons attribution noncommercial noderivatives 4 0 international public license
notice cc-by (?:released|distributed|available|published|licen[sc]ed) under (?:a |the )?creative commons attribution licen[sc]e
notice cc-by-sa (?:released|distributed|available|published|licen[sc]ed) under (?:a |the )?creative commons attribution share ?alike licen[sc]e
notice cc (?:released|distributed|available|published|licen[sc]ed) under (?:a |the )?creative commons licen[sc]e
name cc-by creative commons attribution
name cc-by-sa creative commons attribution share ?alike
name cc-by-nc creative commons attribution non ?commercial
name cc-by-nd creative commons attribution no ?deriv(?:ative)?s?
name cc-by-nc-sa creative commons attribution non ?commercial share ?alike
name cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
name cc0-1.0 creative commons zero(?: v?1 0)?
name cc creative commons licen[sc]e
[creativecommons]
link cc-by creativecommons org licenses by [1-4] [05]
link cc-by-sa creativecommons org licenses by sa [1-4] [05]
link cc-by-nc creativecommons org licenses by nc [1-4] [05]
link cc-by-nd creativecommons org licenses by nd [1-4] [05]
link cc-by-nc-sa creativecommons org licenses by nc sa [1-4] [05]
link cc-by-nc-nd creativecommons org licenses by nc nd [1-4] [05]
link cc0-1.0 creativecommons org publicdomain zero 1 0
link public-domain creativecommons org publicdomain mark 1 0
[cc]
notice cc-by (?:released|distributed|available|published|licen[sc]ed) under (?:a |the )?cc by
name cc-by-4.0 cc by 4 0
name cc-by-3.0 cc by 3 0
name cc-by-2.0 cc by 2 0
name cc-by-sa-4.0 cc by sa 4 0
name cc-by-sa-3.0 cc by sa 3 0
name cc-by-sa-2.5 cc by sa 2 5
name cc-by-nc-4.0 cc by nc 4 0
name cc-by-nc-3.0 cc by nc 3 0
name cc-by-nd-4.0 cc by nd 4 0
name cc-by-nd-3.0 cc by nd 3 0
name cc-by-nc-sa-4.0 cc by nc sa 4 0
name cc-by-nc-sa-3.0 cc by nc sa 3 0
name cc-by-nc-nd-4.0 cc by nc nd 4 0
name cc-by-nc-nd-3.0 cc by nc nd 3 0
name cc-by-sa cc by sa
name cc-by-nc cc by nc
name cc-by-nd cc by nd
name cc-by-nc-sa cc by nc sa
name cc-by-nc-nd cc by nc nd
[cc0]
notice cc0-1.0 (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of )?cc0
name cc0-1.0 cc0(?: 1 0)?

[unlicense]
link unlicense unlicense org
name unlicense the unlicense
[unencumbered]
text unlicense this is free and unencumbered software released into the public domain
[domain]
notice public-domain (?:released|placed|dedicated|put) (?:in|into|to) the public domain
notice public-domain (?:is|are) in the public domain
[wtfpl]
name wtfpl wtfpl(?: v?2)?

[artistic]
text artistic-2.0 the artistic license 2 0 copyright c 2000 2006 the perl foundation
notice artistic (?:released|distributed|available|published|licen[sc]ed) under (?:the )?(?:terms of the )?artistic licen[sc]e
name artistic-2.0 artistic licen[sc]e (?:v|version )?2 0
name artistic-1.0 artistic licen[sc]e (?:v|version )?1 0
name artistic artistic licen[sc]e
[perl]
notice perl (?:under|on) the same terms as (?:the )?perl(?: 5)?(?: itself)?

[zlib]
notice zlib (?:released|distributed|available|published|licen[sc]ed) under (?:the )?zlib(?: libpng)? licen[sc]e
name zlib zlib(?: libpng)? licen[sc]e
[misrepresented]
text zlib the origin of this software must not be misrepresented you must not claim that you wrote the original software
[altered]
text zlib altered source versions must be plainly marked as such and must not be misrepresented as being the original software

[python]
text psf-2.0 python software foundation license version 2
notice psf (?:released|distributed|available|published|licen[sc]ed) under (?:the )?python software foundation licen[sc]e
name psf python software foundation licen[sc]e
[php]
text php-3.01 the php license version 3 01
name php php licen[sc]e
[ruby]
notice ruby (?:under|on) the same terms as ruby
name ruby ruby licen[sc]e
[openssl]
text openssl this product includes software developed by the openssl project for use in the openssl toolkit
name openssl openssl licen[sc]e
[postgresql]
name postgresql postgresql licen[sc]e
[cddl]
text cddl-1.0 common development and distribution license cddl version 1 0
name cddl-1.1 cddl (?:v|version )?1 1
name cddl-1.0 cddl (?:v|version )?1 0
name cddl cddl
[eupl]
notice eupl (?:released|distributed|available|published|licen[sc]ed) under (?:the )?eupl
name eupl-1.2 eupl (?:v|v |version )?1 2
name eupl-1.1 eupl (?:v|v |version )?1 1
[european]
name eupl european union public licen[sc]e
[microsoft]
text ms-pl microsoft public license ms pl this license governs use of the accompanying software
text ms-rl microsoft reciprocal license ms rl this license governs use of the accompanying software
name ms-pl microsoft public licen[sc]e
name ms-rl microsoft reciprocal licen[sc]e
[sil]
text ofl-1.1 sil open font license version 1 1 26 february 2007
name ofl-1.1 sil open font licen[sc]e(?: (?:v|version )?1 1)?
[ofl]
name ofl-1.1 ofl (?:v|version )?1 1
[academic]
text afl-3.0 licensed under the academic free license version 3 0
name afl academic free licen[sc]e
[ncsa]
name ncsa (?:university of illinois )?ncsa open source licen[sc]e
[odbl]
name odbl-1.0 odbl(?: (?:v|version )?1 0)?
[opendatacommons]
link odbl-1.0 opendatacommons org licenses odbl
link odc-by-1.0 opendatacommons org licenses by
link pddl-1.0 opendatacommons org licenses pddl
[mongodb]
text sspl-1.0 server side public license version 1 october 16 2018(?: \S+){0,12}? mongodb
[server]
name sspl-1.0 server side public licen[sc]e
[business]
name busl-1.1 business source licen[sc]e(?: (?:v|version )?1 1)?
[commons]
name commons-clause commons clause(?: license condition)?
[elastic]
name elastic-2.0 elastic licen[sc]e (?:v|version )?2(?: 0)?

[reserved]
notice proprietary all rights reserved
[confidential]
notice proprietary (?:proprietary and confidential|confidential and proprietary)(?: information)?
[redistribute]
notice proprietary you may not (?:copy |modify |reproduce |use )?(?:or )?redistribute
"""
