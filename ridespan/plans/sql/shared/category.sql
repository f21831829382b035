unnest(['vendorid', 'hour', 'dayofweek', 'is_weekend', 'pu_do']) AS feature,
unnest([
    coalesce(vendorid::TEXT, 'nan'),
    coalesce(hour::TEXT, 'nan'),
    coalesce(dayofweek::TEXT, 'nan'),
    is_weekend::TEXT,
    pu_do
]) AS category
