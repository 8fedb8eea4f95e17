"""Multinomial naive Bayes over words, stored as a table so that vocabulary size is unbounded.

MLlib's implementation holds the vocabulary in a single matrix and also smooths the class priors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.scoring import map_values
from tallycast.functions.text import words
from tallycast.operators.lookup import Lookup
from tallycast.sources.folders import Folder
from tallycast.workspace import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """Log priors by class, plus ``counts`` and ``log_probs`` arrays per ``term`` in the same class order.

    If any class has no training documents, the model is not ``usable`` and outputs no terms or predictions.
    """

    log_priors: dict[str, float]
    terms: Lookup

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str,
        label: str,
        classes: Sequence[str],
        is_training: Column | None = None,
    ) -> "NaiveBayes":
        """Fit per-class word probabilities with add-one smoothing. Labels not in ``classes`` are ignored.

        Documents that do not match ``is_training`` contribute to the vocabulary but not to the counts.
        """
        label_index = map_values(
            F.col(label), {name: index for index, name in enumerate(classes)}
        )
        training_label = (
            label_index if is_training is None else F.when(is_training, label_index)
        )
        labelled_df = documents.filter(label_index.isNotNull()).select(
            training_label.alias("code"), text
        )
        class_indices = range(len(classes))
        class_counts = F.array(
            *(F.count_if(F.col("code") == index) for index in class_indices)
        )

        occurrences = labelled_df.select(
            "code", F.explode(words(F.col(text))).alias("term")
        )
        counts = materialize(
            occurrences.groupBy("term").agg(class_counts.alias("counts"))
        )
        smoothed = [F.col("counts")[index] + 1 for index in class_indices]
        totals = counts.agg(*map(F.sum, smoothed)).first()
        log_probs = F.array(
            *(F.log(count / total) for count, total in zip(smoothed, totals))
        )

        (class_sizes,) = labelled_df.agg(class_counts).first()
        log_priors = [
            math.log(size / sum(class_sizes)) if size else -math.inf
            for size in class_sizes
        ]
        terms = Lookup(counts.withColumn("log_probs", log_probs), ["term"])
        return cls(dict(zip(classes, log_priors)), terms)

    @property
    def usable(self) -> bool:
        return all(map(math.isfinite, self.log_priors.values()))

    def as_table(self) -> DataFrame:
        """Return the model parameters with one row per class and term."""
        rows = [
            F.struct(
                F.lit(name).alias("class_name"),
                "term",
                F.col("counts")[index].alias("term_count"),
                F.col("log_probs")[index].alias("log_prob"),
                F.lit(log_prior).alias("log_prior"),
            )
            for index, (name, log_prior) in enumerate(self.log_priors.items())
        ]
        return self.terms.table.filter(F.lit(self.usable)).select(
            F.inline(F.array(*rows))
        )

    def classify(
        self, documents: DataFrame, key: Sequence[str], text: str
    ) -> DataFrame:
        """Return the ``n_known`` word count, ``<class>_score`` columns and ``predicted_label`` per unique ``key``.

        Out-of-vocabulary words are ignored, and ties go to the class listed first.
        """
        occurrences = documents.select(
            *key, F.explode_outer(words(F.col(text))).alias("term")
        )
        scores = {
            f"{name}_score": log_prior
            + F.coalesce(F.sum(F.col("log_probs")[index]), F.lit(0.0))
            for index, (name, log_prior) in enumerate(self.log_priors.items())
        }
        scored_df = (
            self.terms.attach(occurrences.filter(F.lit(self.usable)))
            .groupBy(*key)
            .agg(
                F.count("log_probs").alias("n_known"),
                *(score.alias(name) for name, score in scores.items()),
            )
        )
        best_position = F.array_position(
            F.array(*scores), F.array_max(F.array(*scores))
        ).cast("int")
        return scored_df.withColumn(
            "predicted_label", F.element_at(F.lit(list(self.log_priors)), best_position)
        )

    def save(self, folder: Folder) -> None:
        folder.write_rows(
            "classes", self.log_priors.items(), "class_name string, log_prior double"
        )
        folder.write_table("terms", self.terms.table)

    @classmethod
    def load(cls, folder: Folder) -> "NaiveBayes":
        return cls(
            dict(folder.read_rows("classes")),
            Lookup(folder.read_table("terms"), ["term"]),
        )
