"""Split examples into train, test and unlabelled subsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def assign_split(key: str, is_labelled: Column) -> Column:
    """Assign 'train', 'test' or 'unlabelled'. The train/test split is by id, so it is stable."""
    split = F.when(F.col(key) % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")
    return F.when(is_labelled, split).otherwise("unlabelled").alias("subset")
