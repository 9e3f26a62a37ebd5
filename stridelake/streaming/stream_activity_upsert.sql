SELECT * FROM {{deciding_mutations}}
