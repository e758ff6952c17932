"""A small seed lexicon for corpora with few or no toxicity labels."""

# English, French, German and Spanish words and phrases that are almost always abusive.
_ABUSIVE_TERMS = """
    asshole, bastard, bitch, cretin, dickhead, dimwit, dumbass, fuck off, fuck you, halfwit, idiot, imbecile, jackass,
    kill yourself, lowlife, moron, nitwit, numbskull, scumbag, shithead,
    abruti, connard, connasse, crétin, enfoiré, imbécile, salaud, salope, ta gueule,
    arschloch, blödmann, depp, dummkopf, halts maul, mistkerl, schwachkopf, trottel, vollidiot,
    cabrón, cretino, gilipollas, hijo de puta, idiota, imbécil, pendejo
"""
# Words and phrases in the same languages that are often abusive but also have harmless uses.
_RUDE_TERMS = """
    brainless, buffoon, clown, creep, disgusting, drop dead, dumb, fool, garbage, go to hell, hate you, idiotic, jerk,
    loser, moronic, pathetic, scum, shut up, stupid, trash, worthless,
    bouffon, débile, minable, ordure, stupide,
    abschaum, blöd, dumm, erbärmlich, versager,
    basura, escoria, estúpido, inútil, payaso, tonto
"""
WEIGHTS = {
    term.strip(): weight
    for terms, weight in ((_ABUSIVE_TERMS, 0.9), (_RUDE_TERMS, 0.6))
    for term in terms.split(",")
}
# Common phrases that contain a lexicon term but are not offensive.
HARMLESS_PHRASES = (
    "clown fish",
    "garbage bag",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
