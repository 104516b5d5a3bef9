"""Stop word lists for English, German, French and Spanish, with one or two lines per language."""

# Articles and auxiliary verbs: frequent in running prose, rare in menus, lists and advertisements.
ARTICLES_AND_AUXILIARIES = """
    a an the am is are was were be been being have has had can could will would do does did
    der die das den dem des ein eine einen einem einer ist sind war waren hat haben wird werden
    le la les un une du est sont était ont
    el los las una unos unas es son era fue ha han
"""

# Prepositions, conjunctions and pronouns.
LINKING_WORDS = """
    and or but not of to in on at by for from with as that this it he she they we you i his her its their which
    und oder aber nicht von zu mit auf für im als auch aus bei nach sich er sie wir ich
    et ou mais pas ne de à au aux en dans sur par pour avec que qui ce il elle ils nous vous je
    y o pero no del al por para con se su sus lo como
"""

STOP_WORDS = ARTICLES_AND_AUXILIARIES + LINKING_WORDS
