"""Accounts, roles and role checks: registrations, deletions and login claims.

Request logs are applied as tables: each rule becomes a column expression,
"first request wins" becomes a ``min(seq)`` per lower-cased email, and new
user ids are numbered in seq order without a global single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.emails import is_valid_email
from storeline.functions.json_fields import as_string, field, parse_body
from storeline.functions.keys import next_id, with_consecutive_ids
from storeline.functions.sequences import with_previous
from storeline.session import materialize
from storeline.sources.logs import distinct_requests
from storeline.sources.tables import Store

NO_AUTH = "Missing Authorization Header"
UNKNOWN_USER = "Unknown user."
EMAIL_EXISTS = "Email already exists."
REGISTER_ACTIONS = {"register_customer": 1, "register_courier": 3}

# Role each store action needs.
REQUIRED_ROLE = {
    "update": "owner", "product_statistics": "owner", "category_statistics": "owner",
    "search": "customer", "order": "customer", "status": "customer",
    "pay": "customer", "deliver": "customer",
    "orders_to_deliver": "courier", "pick_up": "courier",
}


def email_key(col: F.Column) -> F.Column:
    """Emails compare ignoring case."""
    return F.lower(col)


def role_names(store: Store) -> DataFrame:
    """(user_id, role) for every role link, one row per distinct pair."""
    roles = F.broadcast(store.roles.select("role_id", F.col("name").alias("role")))
    return store.user_roles.select("user_id", "role_id").join(roles, "role_id").select("user_id", "role").distinct()


def account_roles(store: Store) -> DataFrame:
    """Profile and sorted distinct role names of every account (login claims)."""
    per_user = role_names(store).groupBy("user_id").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    return (store.accounts.select("user_id", "email", "forename", "surname")
            .join(per_user, "user_id", "left")
            .select("user_id", "email", "forename", "surname",
                    F.coalesce("roles", F.array().cast("array<string>")).alias("roles")))


def accounts_without_roles(store: Store) -> DataFrame:
    """Accounts with no user_roles row; they can use no store action."""
    return (store.accounts.select("user_id", "email")
            .join(store.user_roles.select("user_id"), "user_id", "left_anti"))


def email_audit(store: Store) -> DataFrame:
    """Syntax validity of each stored email and whether another account shares it ignoring case."""
    accounts = store.accounts.select("user_id", "email")
    shared = (accounts.groupBy(email_key(F.col("email")).alias("_k"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (accounts.join(shared, email_key(accounts["email"]) == shared["_k"], "left")
            .select("user_id", "email",
                    F.coalesce(is_valid_email(F.col("email")), F.lit(False)).alias("valid"),
                    (F.col("_n") > 1).alias("collides")))


def required_role(action: F.Column) -> F.Column:
    expr = None
    for name, role in REQUIRED_ROLE.items():
        expr = (F.when(action == name, F.lit(role)) if expr is None
                else expr.when(action == name, F.lit(role)))
    return expr


def sender_roles(store: Store) -> DataFrame:
    """(email_key, role) for every account role, keyed by lower-cased email."""
    accounts = store.accounts.select("user_id", email_key(F.col("email")).alias("email_key"))
    return accounts.join(role_names(store), "user_id").select("email_key", "role").distinct()


def role_verdicts(requests: DataFrame, store: Store) -> DataFrame:
    """Add ``error`` to distinct store requests: refused unless the sender holds the action's role.

    The check is an equi-join on (email, required role), so no role list is
    built per request.
    """
    asked = requests.select("*", email_key(F.col("email")).alias("email_key"),
                            required_role(F.col("action")).alias("role"))
    granted = sender_roles(store).withColumn("_granted", F.lit(True))
    judged = asked.join(granted, ["email_key", "role"], "left")
    return judged.select(*requests.columns,
                         F.when(F.col("_granted").isNull(), F.lit(NO_AUTH)).alias("error"))


def check_roles(store: Store) -> DataFrame:
    """Every distinct store request, flagged when the sender lacks the role its action needs."""
    requests = distinct_requests(store.store_requests.select("seq", "email", "action"))
    return role_verdicts(requests, store)


def role_denials_by_account(store: Store) -> DataFrame:
    """Per lower-cased sender and action: requests and refusals, where any were refused."""
    verdicts = check_roles(store)
    return (verdicts.groupBy(email_key(F.col("email")).alias("sender"), "action")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("error").alias("denied"))
            .filter(F.col("denied") > 0))


# ---------------------------------------------------------------- registration

REGISTRATION_FIELDS = ["forename", "surname", "email", "password"]


def parse_registrations(requests: DataFrame) -> DataFrame:
    """Registration bodies as strings (null when absent or not a string) plus the syntax verdict."""
    body = requests.select("seq", "ts", "action", parse_body("body").alias("_v"))
    fields = body.select("seq", "ts", "action",
                         *[as_string(field(F.col("_v"), f)).alias(f) for f in REGISTRATION_FIELDS])
    rule = None
    for f in REGISTRATION_FIELDS:
        missing = F.col(f).isNull() | (F.col(f) == "")
        message = F.lit(f"Field {f} is missing.")
        rule = F.when(missing, message) if rule is None else rule.when(missing, message)
    rule = (rule.when(~is_valid_email(F.col("email")), F.lit("Invalid email."))
            .when(F.length("password") < 8, F.lit("Invalid password.")))
    return fields.select("*", rule.alias("syntax_error"),
                         email_key(F.col("email")).alias("email_key"))


def registration_verdicts(store: Store) -> DataFrame:
    """Verdict per logged registration with the new account's fields when accepted."""
    regs = parse_registrations(distinct_requests(store.auth_requests, REGISTER_ACTIONS))
    stored = store.accounts.select(email_key(F.col("email")).alias("email_key")).distinct()
    valid = regs.filter(F.col("syntax_error").isNull()).join(stored, "email_key", "left_anti")
    first = valid.groupBy("email_key").agg(F.min("seq").alias("seq"))
    accepted = with_consecutive_ids(first.select("seq"), ["seq"], "user_id",
                                    next_id(store.accounts, "user_id"))
    role = F.when(F.col("action") == "register_customer", F.lit(1)).otherwise(F.lit(3)).cast("bigint")
    out = regs.join(accepted, "seq", "left")
    error = (F.when(F.col("syntax_error").isNotNull(), F.col("syntax_error"))
             .when(F.col("user_id").isNull(), F.lit(EMAIL_EXISTS)))
    return out.select("seq", "email", error.alias("error"), "user_id",
                      F.when(F.col("user_id").isNotNull(), role).alias("role_id"),
                      "forename", "surname").orderBy("seq")


def register_accounts(store: Store) -> DataFrame:
    """Verdict per logged registration; accepted ones get new user ids and roles."""
    return registration_verdicts(store).select("seq", "email", "error", "user_id", "role_id")


def registered_store(store: Store, verdicts: DataFrame) -> Store:
    """The store with accepted registrations appended (passwords are not kept)."""
    new = verdicts.filter(F.col("user_id").isNotNull())
    accounts = store.accounts.unionByName(new.select("user_id", "email", "forename", "surname"))
    user_roles = store.user_roles.unionByName(new.select("user_id", "role_id"))
    return store.replace(accounts=accounts, user_roles=user_roles)


# ---------------------------------------------------------------- deletion

def delete_accounts(store: Store) -> DataFrame:
    """Verdict per logged self-deletion; the first delete of a stored account removes it."""
    deletes = distinct_requests(store.auth_requests, ["delete"]).select("seq", "email")
    targets = store.accounts.select("user_id", email_key(F.col("email")).alias("email_key"))
    keyed = deletes.withColumn("email_key", email_key(F.col("email"))).join(targets, "email_key", "left")
    first = (keyed.filter(F.col("user_id").isNotNull())
             .groupBy("email_key").agg(F.min("seq").alias("_first")))
    judged = keyed.join(first, "email_key", "left")
    accepted = F.col("user_id").isNotNull() & (F.col("seq") == F.col("_first"))
    error = (F.when(F.col("email").isNull(), F.lit(NO_AUTH))
             .when(~F.coalesce(accepted, F.lit(False)), F.lit(UNKNOWN_USER)))
    return judged.select("seq", "email", error.alias("error"),
                         F.when(error.isNull(), F.col("user_id")).alias("user_id")).orderBy("seq")


def deleted_store(store: Store, verdicts: DataFrame) -> Store:
    """The store without the removed accounts and their role links (orders stay)."""
    gone = verdicts.filter(F.col("user_id").isNotNull()).select("user_id")
    return store.replace(accounts=store.accounts.join(gone, "user_id", "left_anti"),
                         user_roles=store.user_roles.join(gone, "user_id", "left_anti"))


# ---------------------------------------------------------------- full replay

def replay_account_requests(store: Store) -> DataFrame:
    """Registrations and deletions interleaved in seq order, each against the state at its seq.

    Per email the only state is whether an account exists.  After any
    registration that passes the syntax rules the account exists (it was
    created, or it already existed), and after any delete by a known sender
    it does not; so the state before a request is fixed by the previous such
    request on the same email, or by the stored accounts for the first one.
    The previous request is found per (email, seq block), so one busy email
    does not become one task.
    """
    judged = judge_operations(account_operations(distinct_requests(store.auth_requests)), store)
    return judged.select("seq", "action", "email", "error", "user_id").orderBy("seq")


OPERATION_SCHEMA = ("seq bigint, action string, email string, forename string, surname string, syntax_error string, "
                    "email_key string, is_registration boolean")


def account_operations(log: DataFrame) -> DataFrame:
    """Account requests with their syntax verdict and the email they act on; passwords end here."""
    none = F.lit(None).cast("string")
    regs = parse_registrations(log.filter(F.col("action").isin(list(REGISTER_ACTIONS)))).select(
        "seq", "action", "email", "forename", "surname", "syntax_error",
        F.when(F.col("syntax_error").isNull(), F.col("email_key")).alias("email_key"), F.lit(True).alias("is_registration"))
    is_delete = F.col("action") == "delete"
    rest = log.filter(~F.col("action").isin(list(REGISTER_ACTIONS))).select(
        "seq", "action", "email", none.alias("forename"), none.alias("surname"),
        F.when(~is_delete | F.col("email").isNull(), F.lit(NO_AUTH)).alias("syntax_error"),
        F.when(is_delete, email_key(F.col("email"))).alias("email_key"), F.lit(False).alias("is_registration"))
    return regs.unionByName(rest)


def judge_operations(operations: DataFrame, store: Store, first_id: int | None = None) -> DataFrame:
    """Add ``error`` and ``user_id`` to account operations, applied in seq order to the stored accounts.

    New accounts get consecutive ids after the largest stored one, or, with
    ``first_id``, that number plus their seq: an id that stays the same
    whichever other requests are judged with it.
    """
    ops = materialize(operations)
    stored = store.accounts.select(F.col("user_id").alias("_stored_id"), email_key(F.col("email")).alias("email_key"))
    keyed = ops.filter(F.col("email_key").isNotNull()).join(stored, "email_key", "left")
    keyed = materialize(with_previous(keyed, "email_key", "seq", "is_registration", "_previous"))
    exists = F.coalesce(F.col("_previous"), F.col("_stored_id").isNotNull())
    keyed = keyed.withColumn("_accepted", F.col("is_registration") != exists)
    new = F.col("is_registration") & F.col("_accepted")
    if first_id is None:
        new_ids = with_consecutive_ids(keyed.filter(new).select("seq"), ["seq"], "_new_id", next_id(store.accounts, "user_id"))
        keyed = keyed.join(new_ids, "seq", "left")
    else:
        keyed = keyed.withColumn("_new_id", F.when(new, F.lit(first_id) + F.col("seq")))
    keyed = with_previous(keyed, "email_key", "seq", "_new_id", "_holder", ignore_nulls=True)
    error = F.when(~F.col("_accepted"), F.when(F.col("is_registration"), F.lit(EMAIL_EXISTS)).otherwise(F.lit(UNKNOWN_USER)))
    user_id = F.when(F.col("_accepted"), F.when(F.col("is_registration"), F.col("_new_id"))
                     .otherwise(F.coalesce("_holder", "_stored_id")))
    judged = keyed.select(*ops.columns, error.alias("error"), user_id.alias("user_id"))
    refused = ops.filter(F.col("email_key").isNull()).select(
        "*", F.col("syntax_error").alias("error"), F.lit(None).cast("bigint").alias("user_id"))
    return judged.unionByName(refused)


def store_after(store: Store, judged: DataFrame) -> Store:
    """The store with all accepted registrations added and all accepted deletions removed."""
    done = judged.filter(F.col("error").isNull() & F.col("user_id").isNotNull())
    role = F.when(F.col("action") == "register_customer", F.lit(1)).otherwise(F.lit(3)).cast("bigint")
    added = registered_store(store, done.filter("is_registration").withColumn("role_id", role))
    return deleted_store(added, done.filter("not is_registration"))


def accounts_after_requests(store: Store) -> DataFrame:
    """Profile and role names of every account that exists once the whole account log has been applied."""
    judged = materialize(judge_operations(account_operations(distinct_requests(store.auth_requests)), store))
    return account_roles(store_after(store, judged))
