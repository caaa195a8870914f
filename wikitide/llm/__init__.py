"""Operators that prepare text, vectors and pages as language-model training data.

Nothing else in the library imports this package.  Every operator takes a
DataFrame and reads only the columns it names, so further columns of any name
do no harm.  ``queries`` applies the operators to the tables of a folder.
"""
