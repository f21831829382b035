coalesce(pulocationid::TEXT, 'nan') || '_' || coalesce(dolocationid::TEXT, 'nan')
