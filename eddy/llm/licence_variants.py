"""Whole licences that differ from a stored one in a few passages.

Each entry names the stored licence and the passages that change: the first and last words of
a passage (both included) and what stands in its place.  White space does not count.
"""

from __future__ import annotations

_NETWORK_USE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, "
    "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a "
    "computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your "
    "version by providing access to the Corresponding Source from a network server at no charge, through some standard or "
    "customary means of facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any "
    "work covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph. "
    "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work "
    "licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The "
    "terms of this License will continue to apply to the part which is the covered work, but the work with which it is combined "
    "will remain governed by version 3 of the GNU General Public License.")

_AFFERO_PREAMBLE = (
    "A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the program, if they "
    "receive widespread use, become available for other developers to incorporate. Many developers of free software are heartened "
    "and encouraged by the resulting cooperation. However, in the case of software used on network servers, this result may fail "
    "to come about. The GNU General Public License permits making a modified version and letting the public access it on a server "
    "without ever releasing its source code to the public. The GNU Affero General Public License is designed specifically to "
    "ensure that, in such cases, the modified source code becomes available to the community. It requires the operator of a "
    "network server to provide the source code of the modified version running there to the users of that server. Therefore, "
    "public use of a modified version, on a publicly accessible server, gives the public access to the source code of the modified "
    "version. An older license, called the Affero General Public License and published by Affero, was designed to accomplish "
    "similar goals. This is a different license, not a version of the Affero GPL, but Affero has released a new version of the "
    "Affero GPL which permits relicensing under this license.")

_WITHOUT_SHARE_ALIKE = [
    ("c. BY-SA Compatible License", "equivalent of this Public License.", ""),
    ("g. License Elements means", "Attribution and ShareAlike.", ""),
    ("b. Additional offer from the Licensor -- Adapted Material.", "Adapter's License You apply.", ""),
    ("b. ShareAlike.", "rights granted under the Adapter's License You apply.",
     "4. If You Share Adapted Material You produce, the Adapter's License You apply must not prevent recipients of the Adapted "
     "Material from complying with this Public License."),
    (", including for purposes of", "Section 3(b)", ""),
]

_NON_COMMERCIAL = [
    ("i. Licensed Rights means", "Licensed Rights means",
     "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. For purposes "
     "of this Public License, the exchange of the Licensed Material for other material subject to Copyright and Similar Rights by "
     "digital file-sharing or similar means is NonCommercial provided there is no payment of monetary compensation in connection "
     "with the exchange. i. Licensed Rights means"),
    ("in whole or in part; and", "in part; and", "in whole or in part, for NonCommercial purposes only; and"),
    ("produce, reproduce, and Share Adapted Material.", "Adapted Material.",
     "produce, reproduce, and Share Adapted Material for NonCommercial purposes only."),
    ("right to collect such royalties.", "royalties.",
     "right to collect such royalties, including when the Licensed Material is used other than for NonCommercial purposes."),
    ("portion of the contents of the database;", "database;", "portion of the contents of the database for NonCommercial purposes only;"),
]

VARIANTS = {
    "AGPL-3.0-only": ("GPL-3.0-only", [
        ("Version 3, 29 June 2007", "2007", "Version 3, 19 November 2007"),
        ("the GNU General Public License is intended", "Foundation, use the GNU General Public License for most of our software; it applies also to "
         "any other work released this way by its authors. You can apply it to your programs, too.",
         "our General Public Licenses are intended to guarantee your freedom to share and change all versions of a program--to make "
         "sure it remains free software for all its users."),
        ("To protect your rights, we need", "they know their rights.", ""),
        ("Developers that use the GNU GPL", "distribute and/or modify it.",
         "Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on the software, and "
         "(2) offer you this License which gives you legal permission to copy, distribute and/or modify the software."),
        ("For the developers' and authors' protection", "render the program non-free.", _AFFERO_PREAMBLE),
        ("13. Use with the GNU Affero", "apply to the combination as such.", _NETWORK_USE),
        ("If the program does terminal interaction", 'you would use an "about box".',
         "If your software can interact with users remotely through a computer network, you should also make sure that it provides a way "
         "for users to get its source. For example, if your program is a web application, its interface could display a \"Source\" link "
         "that leads users to an archive of the code. There are many ways you could offer source, and different solutions will be better "
         "for different programs; see section 13 for the specific requirements."),
        ("The GNU General Public License does not permit", "why-not-lgpl.html>.", ""),
    ], ("GNU General Public License", "GNU Affero General Public License")),
    "CC-BY-4.0": ("CC-BY-SA-4.0", _WITHOUT_SHARE_ALIKE, ("Attribution-ShareAlike", "Attribution")),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", _WITHOUT_SHARE_ALIKE + _NON_COMMERCIAL, ("Attribution-ShareAlike", "Attribution-NonCommercial")),
}


def variant(text: str, passages: list[tuple[str, str, str]], name: tuple[str, str]) -> str:
    """``text`` under another licence's ``name`` (old, new), with its ``passages`` changed."""
    text = " ".join(text.split())
    kept = []
    for first, last, instead in passages:
        start = text.index(first)
        end = text.index(last, start) + len(last)
        # Names inside new passages are already right.
        text = f"{text[:start]}\0{len(kept)}\0{text[end:]}"
        kept.append(instead)
    text = text.replace(*name).replace(name[0].upper(), name[1].upper())
    for i, instead in enumerate(kept):
        text = text.replace(f"\0{i}\0", instead)
    return text
