"""DataFrame operators: cleaning, ordered series, quantiles, features, sampling,
scaling, logistic fitting, scoring and evaluation."""
