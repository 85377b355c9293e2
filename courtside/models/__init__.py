"""Predictive models trained with Spark ML on earlier seasons and scored on later ones."""
