"""Operations of a training-data pipeline for language models, as Spark jobs over document tables."""
