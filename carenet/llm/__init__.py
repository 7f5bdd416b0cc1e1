"""Operations for preparing text corpora to train language models on.

Every module takes a ``documents`` DataFrame (an id, a text and any other
columns) and works on whole texts.  A null text counts as an empty one.
"""
