"""Common stop words, used to distinguish prose from lists and noise."""

_BY_LANGUAGE = {
    "English": "a and are as at be by for from have in is it of on that the this to was with",
    "French": "à au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "German": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "Spanish": "al con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = frozenset(" ".join(_BY_LANGUAGE.values()).split())
