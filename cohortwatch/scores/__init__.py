"""Blending, evaluation and decision rules for model scores.

A scores table has ``student_id``, ``model_name``, ``fold`` and the probabilities ``p_low``,
``p_medium`` and ``p_high``. An outcomes table has ``student_id`` and the ``dropout_risk`` label.
"""
