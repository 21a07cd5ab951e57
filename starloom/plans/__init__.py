"""The modelling and reporting plans: staging, star dimensions and facts,
activity analytics, lookup tables, tweet wrangling and whole loads."""
