SELECT unnest(['ento_collection', 'ento_mosquito', 'pheno_site', 'pheno_assay', 'hbo_household', 'hbo_person']) AS form
